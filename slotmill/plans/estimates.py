"""Approximate aggregations and model-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill.analytics import summaries
from slotmill.analytics.log_audits import find_unknown_payloads
from slotmill.analytics.tokens import transfers
from slotmill.models.chain_clock import ChainClock
from slotmill.models.failure_risk import FailureModel, features
from slotmill.models.layout_inference import infer_layouts
from slotmill.models.segments import segment_wallets
from slotmill.operators.evaluation import materialize
from slotmill.session import scratch_folder
from slotmill.sources.tables import Dataset

FIRST_SCORED_SLOT = 417_000_000


def approx_daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct transactions per program and day, with rollups, from persisted sketches."""
    events = Dataset(spark, folder).read("stored_events")
    return summaries.roll_up_sketches(
        summaries.write_daily_sketches(events, scratch_folder(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate transfer amount quantiles per token."""
    return summaries.estimate_amount_quantiles(
        transfers(Dataset(spark, folder).read("stored_events"))
    )


def approx_heavy_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the wallets that pay for at least 1% of all transactions."""
    return summaries.find_frequent_payers(
        Dataset(spark, folder).read("chain_transactions"), one_in=100
    )


def approx_signature_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check every listed signature against a persisted Bloom filter of the stored signatures."""
    data = Dataset(spark, folder)
    bloom_filter = summaries.write_signature_filter(
        data.read("stored_events"), scratch_folder(spark, "signature-filter")
    )
    return summaries.maybe_stored(data.read("signature_listings"), bloom_filter)


def slot_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the slot of each stored live event with a time-to-slot model fitted on backfilled events."""
    events = Dataset(spark, folder).read("stored_events")
    return ChainClock.fit(events).with_estimates(
        events.filter("slot = 0").select("event_id", "event_time")
    )


def failure_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Train a failure classifier on earlier transactions and score later ones with the saved model."""
    data = Dataset(spark, folder)
    examples = materialize(
        features(data.read("chain_transactions"), data.read("signature_listings"))
    )
    model = FailureModel.train(
        examples.filter(f"slot < {FIRST_SCORED_SLOT}"),
        scratch_folder(spark, "failure-model"),
    )
    return model.score(examples.filter(f"slot >= {FIRST_SCORED_SLOT}"))


def wallet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets into five segments by transfer behaviour."""
    return segment_wallets(
        transfers(Dataset(spark, folder).read("stored_events")), segments=5
    )


def unknown_layout_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer field types for frequent payloads with no IDL definition, and count the payloads those types decode."""
    data = Dataset(spark, folder)
    catalog = data.catalog(with_prefixes=False).valid()
    return infer_layouts(
        find_unknown_payloads(data.read("chain_transactions"), catalog)
    )
