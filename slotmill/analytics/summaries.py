"""Sketches and compact summaries that avoid expensive exact aggregations over the whole event store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.times import utc_day
from slotmill.indexing.transactions import transactions
from slotmill.operators.bloom import build_bloom_filter, probe_bloom_filter

ALL = "all"
# 2^14 registers: a sketch takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _write_and_read_back(summary: DataFrame, output_dir: str) -> DataFrame:
    summary.write.parquet(output_dir)
    return summary.sparkSession.read.schema(summary.schema).parquet(output_dir)


def write_daily_sketches(events: DataFrame, output_dir: str) -> DataFrame:
    """Write mergeable HyperLogLog sketches of signatures per program and day, then read them back."""
    # Hash the signatures first because HLL sketches ignore empty strings.
    sketches = events.groupBy(
        "program_id", utc_day("event_time").alias("event_date")
    ).agg(
        F.expr("count(*) AS events"),
        F.expr(f"hll_sketch_agg(xxhash64(signature), {SKETCH_BITS}) AS sketch"),
    )
    return _write_and_read_back(sketches, output_dir)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct transactions per program and day, with ``all`` totals for each, without scanning events."""
    merged = sketches.cube("program_id", "event_date").agg(
        F.expr("sum(events) AS events"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS transactions_estimate"),
    )
    return merged.selectExpr(
        f"coalesce(program_id, '{ALL}') AS program_id",
        f"coalesce(cast(event_date AS string), '{ALL}') AS period",
        "events",
        "transactions_estimate",
    )


def estimate_amount_quantiles(
    transfers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate transfer amount percentiles per token, using mergeable summaries to avoid a sort."""
    quantiles_sql = ", ".join(f"{percentile}D / 100" for percentile in percentiles)
    estimates = transfers.groupBy("program_id").agg(
        F.expr("count(*) AS transfers"),
        F.expr(
            f"percentile_approx(double(amount), array({quantiles_sql}), {QUANTILE_ACCURACY}) AS amounts"
        ),
    )
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    exploded = estimates.selectExpr(
        "*",
        f"inline(arrays_zip({percentiles_sql}, amounts)) AS (percentile, amount_estimate)",
    )
    return exploded.select("program_id", "percentile", "transfers", "amount_estimate")


def find_frequent_payers(documents: DataFrame, one_in: int = 100) -> DataFrame:
    """Find heavy hitters: fee payers that account for at least ``1 / one_in`` of transactions.

    At most ``one_in`` payers can qualify, so the top ``one_in + 1`` rollup rows include them all and the grand total.
    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    counts = (
        transactions(documents)
        .filter("fee_payer IS NOT NULL")
        .rollup("fee_payer")
        .agg(F.expr("count(*) AS paid"))
    )
    top_counts = counts.orderBy(F.desc("paid")).limit(one_in + 1)
    summary = top_counts.selectExpr(
        "collect_list(struct(fee_payer, paid)) AS payers",
        "max(paid) AS total_transactions",
    )
    payers = summary.selectExpr(
        "inline(payers) AS (fee_payer, transactions_estimate)", "total_transactions"
    )
    return payers.filter(
        f"fee_payer IS NOT NULL AND transactions_estimate * {one_in} >= total_transactions"
    )


def write_signature_filter(events: DataFrame, output_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored signatures for later runs, then read it back."""
    return _write_and_read_back(build_bloom_filter(events, "signature"), output_dir)


def maybe_stored(signatures: DataFrame, signature_filter: DataFrame) -> DataFrame:
    """Test each distinct signature for membership using only the Bloom filter. There are no false negatives."""
    return probe_bloom_filter(
        signatures.select("signature").distinct(),
        "signature",
        signature_filter,
        "maybe_stored",
    )
