"""Constants, SQL fragments and helpers shared across plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from slotmill.catalog.registry import Catalog
from slotmill.functions.fallbacks import split_fallbacks, with_fallback_parts
from slotmill.indexing.backfill import Backfill
from slotmill.operators.evaluation import estimated_bytes
from slotmill.session import scratch_folder
from slotmill.sinks.store import IMPORTED, EventStore
from slotmill.sources.schemas import SCHEMAS_BY_TABLE, EVENT_HEADER_COLUMNS
from slotmill.sources.tables import Dataset
from slotmill.streaming.feed import Feed
from slotmill.streaming.runner import Schedule

# A fixed run time makes backfills reproducible.
RUN_TIME = datetime(2025, 4, 8, tzinfo=timezone.utc)
SIGNATURES_PER_PROGRAM = 1000
BYTES_PER_STATE_PARTITION = 1 << 20
WATCHED_WALLET = "HVrVZ6kHHzuPUEZsLP874ygyBmJdjmMW6WnkvDNrHvN"
EXCHANGE_PROGRAM = "Fxx1ZuoTxU5AcwFUrmNCMAQBh5XVWnEMgov8HYKjR9og"

EVENTS_CTE = """stored AS (
    SELECT * REPLACE (timezone('UTC', event_time) AS event_time), try_cast(event_data AS JSON) AS doc
    FROM stored_events)"""

TRANSFERS_CTE = f"""{EVENTS_CTE}, transfers AS (
    SELECT program_id, event_time, doc->>'from' AS sender, doc->>'to' AS receiver,
           try_cast(doc->>'amount' AS DECIMAL(38,0)) AS amount
    FROM stored
    WHERE ends_with(event_name, '_Transfer') AND json_type(doc->'from') = 'VARCHAR'
      AND json_type(doc->'to') = 'VARCHAR' AND json_type(doc->'amount') = 'VARCHAR'
      AND regexp_full_match(doc->>'amount', '[0-9]{{1,20}}'))"""

TRANSACTIONS_CTE = """readable AS (
    SELECT fetch_id, signatures[1] AS signature, slot, meta.err AS err, meta.fee AS fee, meta.log_messages AS logs,
           CASE WHEN block_time BETWEEN -62135596800 AND 253402300799 THEN block_time END AS block_time
    FROM chain_transactions
    WHERE tx_encoding = 'json' AND signatures[1] IS NOT NULL
      AND (meta.err IS NOT NULL OR meta.log_messages IS NOT NULL)),
txs AS (SELECT * FROM readable QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY signature))"""


def build_backfill(data: Dataset, catalog: Catalog, **options) -> Backfill:
    """Build a backfill for the dataset's active programs."""
    active_catalog = catalog.active(data.read("program_accounts"))
    return Backfill(
        active_catalog,
        data.read("signature_listings"),
        data.read("chain_transactions"),
        RUN_TIME,
        **options,
    )


def new_store(data: Dataset) -> EventStore:
    """Create an empty event store."""
    return EventStore(data.spark, scratch_folder(data.spark, "store")).create()


def copy_event_store(data: Dataset) -> EventStore:
    """Copy the dataset's stored events into a new, writable store."""
    store = new_store(data)
    store.load(data.read("stored_events"))
    return store


def build_feed(data: Dataset, table: str, order_by: str, where: str = "true") -> Feed:
    """Build a feed that streams a table in at least two micro-batches."""
    return Feed(
        data.spark,
        data.path(table),
        SCHEMAS_BY_TABLE[table],
        order_by,
        min_batches=2,
        where=where,
    )


def new_schedule(data: Dataset, table: str | None = None) -> Schedule:
    """Create a schedule with a new checkpoint directory, sizing the state partition count from ``table`` if given.

    Each state partition writes files in every micro-batch, so small tables get fewer partitions.
    """
    checkpoint = scratch_folder(data.spark, "progress")
    if table is None:
        return Schedule(checkpoint)
    max_partitions = int(data.spark.conf.get("spark.sql.shuffle.partitions"))
    return Schedule(
        checkpoint,
        None,
        min(
            max_partitions,
            2 + estimated_bytes(data.read(table)) // BYTES_PER_STATE_PARTITION,
        ),
    )


def select_with_payload(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the event headers with the decoded payload, or the hex-encoded body if decoding failed."""
    return split_fallbacks(events).selectExpr(
        *EVENT_HEADER_COLUMNS, "event_data", "fallback_hex", *extra_columns
    )


def select_with_provenance(events: DataFrame) -> DataFrame:
    """Select the event headers without the payload, flagging fallbacks and events added by an indexer."""
    return with_fallback_parts(events).selectExpr(
        *EVENT_HEADER_COLUMNS,
        "fallback_hex IS NOT NULL AS is_fallback",
        f"origin != '{IMPORTED}' AS added",
    )
