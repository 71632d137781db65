"""Historical backfills, and upstream validation of signature listings and transaction documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill.indexing import listings, transactions
from slotmill.indexing.backfill import run_backfill
from slotmill.plans.shared import (
    RUN_TIME,
    SIGNATURES_PER_PROGRAM,
    TRANSACTIONS_CTE,
    build_backfill,
    copy_event_store,
    new_store,
    select_with_payload,
    select_with_provenance,
)
from slotmill.session import scratch_folder
from slotmill.sinks.store import EventStore
from slotmill.sinks.table import Table
from slotmill.sources.responses import ResponseLanding
from slotmill.sources.schemas import CHAIN_TRANSACTIONS, SIGNATURE_LISTINGS
from slotmill.sources.tables import Dataset


def _backfill_new_store(data: Dataset, **options) -> DataFrame:
    work_dir = scratch_folder(data.spark, "backfill")
    run_backfill(
        data.spark,
        listings=data.path("signature_listings"),
        documents=data.path("chain_transactions"),
        accounts=data.path("program_accounts"),
        idl_folder=data.path("idl_files"),
        prefixes=data.read("prefix_settings"),
        store=f"{work_dir}/store",
        quarantine=f"{work_dir}/quarantine",
        run_time=RUN_TIME,
        **options,
    )
    return select_with_payload(EventStore(data.spark, f"{work_dir}/store").read())


def backfill_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Index the latest 1,000 signatures per program, assigning each to one program, and return the stored events."""
    return _backfill_new_store(
        Dataset(spark, folder), limit=SIGNATURES_PER_PROGRAM, single_program=True
    )


def backfill_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Index every signature for each program that lists it, and return the stored events."""
    return _backfill_new_store(Dataset(spark, folder))


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill into a populated store, stop after the first stage, then rerun the full job."""
    data = Dataset(spark, folder)
    store = copy_event_store(data)
    backfill = build_backfill(data, data.catalog())
    for slot_range in backfill.stages(2)[:1]:
        backfill.run(store, slot_range)
    reopened_store = EventStore(spark, store.path).create()
    backfill.run(reopened_store)
    return select_with_provenance(reopened_store.read())


def backfill_missed_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Index only the listed transactions missing from the live feed, to avoid storing duplicates."""
    data = Dataset(spark, folder)
    store = new_store(data)
    backfill = build_backfill(
        data, data.catalog(), heard=data.read("log_notifications")
    )
    backfill.run(store)
    return select_with_payload(store.read())


def backfill_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize :func:`backfill_latest` with signature and event counts per program and in total."""
    data = Dataset(spark, folder)
    return build_backfill(
        data, data.catalog(), limit=SIGNATURES_PER_PROGRAM, single_program=True
    ).summary()


def latest_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 signatures per address, which are the input to a limited backfill."""
    return listings.get_latest_per_program(
        Dataset(spark, folder).read("signature_listings"), SIGNATURES_PER_PROGRAM
    )


LATEST_SIGNATURES_SQL = f"""
SELECT program_id, signature, max(slot) AS slot,
       row_number() OVER (PARTITION BY program_id ORDER BY max(slot) DESC, signature)::INT AS recency
FROM signature_listings GROUP BY program_id, signature QUALIFY recency <= {SIGNATURES_PER_PROGRAM}"""


def signature_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every listed signature and quarantine the listings whose signature cannot be fetched."""
    listings_df = Dataset(spark, folder).read("signature_listings")
    schema = f"{SIGNATURE_LISTINGS}, verdict string"
    quarantine = Table(
        spark,
        scratch_folder(spark, "invalid-listings"),
        schema,
        keys=["program_id", "signature"],
    )
    quarantine.append(
        listings.with_signature_verdict(listings_df).filter("verdict != 'valid'")
    )
    return listings.validate_signatures(listings_df)


def pending_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signatures that the next backfill still has to fetch."""
    data = Dataset(spark, folder)
    active_catalog = data.catalog().active(data.read("program_accounts"))
    listings_df = listings.filter_by_programs(
        data.read("signature_listings"), active_catalog.program_ids
    )
    return listings.find_pending_signatures(
        listings_df, data.read("chain_transactions"), data.read("stored_events")
    )


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the documents that cannot be indexed, partitioned by reason, and return them."""
    schema = f"{CHAIN_TRANSACTIONS}, signature string, recovered boolean, reason string"
    quarantine = Table(
        spark,
        scratch_folder(spark, "rejects"),
        schema,
        keys=["fetch_id"],
        partition_by=["reason"],
    )
    quarantine.insert(
        transactions.rejects(Dataset(spark, folder).read("chain_transactions"))
    )
    return quarantine.read().select(
        "fetch_id", "slot", "signature", "reason", "recovered"
    )


TRANSACTION_REJECTS_SQL = f"""
WITH {TRANSACTIONS_CTE}, judged AS (
    SELECT fetch_id, slot, signatures[1] AS signature,
           CASE WHEN meta IS NULL THEN 'no_meta' WHEN meta.err IS NOT NULL THEN NULL
                WHEN meta.log_messages IS NULL THEN 'no_logs' WHEN tx_encoding != 'json' THEN 'not_json'
                WHEN signatures[1] IS NULL THEN 'no_signature' END AS reason
    FROM chain_transactions)
SELECT *, EXISTS (FROM readable WHERE readable.signature = judged.signature) AS recovered
FROM judged WHERE reason IS NOT NULL"""


def ingest_rpc_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw RPC responses as transaction documents, quarantine the rest, and return each response's outcome."""
    work_dir = scratch_folder(spark, "responses")
    landing = ResponseLanding.at(
        spark, f"{work_dir}/transactions", f"{work_dir}/quarantine"
    )
    landing.ingest(Dataset(spark, folder).read("rpc_responses"))
    return landing.outcomes()
