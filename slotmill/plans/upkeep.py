"""Plans that create, repair, migrate and validate the event store."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from slotmill import files
from slotmill.analytics import consistency
from slotmill.catalog.registry import Catalog
from slotmill.indexing import adoption, maintenance, upgrades
from slotmill.indexing.numbering import match_live_events
from slotmill.indexing.restore import restore_from_queue
from slotmill.operators.ranking import first_per_key
from slotmill.plans.shared import (
    EVENTS_CTE,
    build_backfill,
    copy_event_store,
    new_store,
    select_with_payload,
)
from slotmill.session import scratch_folder
from slotmill.sinks.catch_up import QueueTable, publish_unsent
from slotmill.sinks.database import Database
from slotmill.sinks.documents import export_events, import_events
from slotmill.sinks.store import BOTH, IMPORTED, RESTORED, EventStore
from slotmill.sources.schemas import EVENT_COLUMNS, EVENT_HEADER_COLUMNS
from slotmill.sources.tables import Dataset
from slotmill.sources.topics import parse_records
from slotmill.streaming.live import LiveIndexer

DATABASE_SETTING = "spark.slotmill.database.url"
RETENTION_START_DATE = date(2025, 3, 28)

_STORE_DAYS_QUERY = """
SELECT event_date, count(*) AS events, count(DISTINCT signature) AS transactions, count_if(slot = 0) AS live_events,
       min(nullif(slot, 0)) AS min_slot, max(nullif(slot, 0)) AS max_slot,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM {store} GROUP BY event_date"""


def init_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load a store twice to exercise idempotency, then query its daily statistics in SQL."""
    path = scratch_folder(spark, "store")
    table_name = f"event_store_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        EventStore(spark, path, table_name).create().load(
            Dataset(spark, folder).read("stored_events")
        )
    return spark.sql(_STORE_DAYS_QUERY.format(store=table_name))


STORE_DAYS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_time::DATE AS event_date, count(*) AS events, count(DISTINCT signature) AS transactions,
       count(*) FILTER (slot = 0) AS live_events, min(slot) FILTER (slot != 0) AS min_slot,
       max(slot) FILTER (slot != 0) AS max_slot, min(event_time) AS first_time, max(event_time) AS last_time
FROM stored GROUP BY ALL"""


def merge_live_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a backfill into a store of live rows to fill in their actual slot and block time."""
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog()
    store = new_store(dataset)
    LiveIndexer(catalog.valid(), store).index_batch(
        dataset.read("log_notifications"), batch_id=0
    )
    maintenance.merge_events(store, build_backfill(dataset, catalog).events())
    return select_with_payload(store.read(), "origin AS seen_in")


def repair_live_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the slot and block time of live rows from signature listings, and return all rows with a repair flag."""
    dataset = Dataset(spark, folder)
    store = copy_event_store(dataset)
    repaired = maintenance.repair_live_slots(store, dataset.read("signature_listings"))
    flagged = store.read().join(
        repaired.selectExpr("event_id", "true AS mark"), "event_id", "left"
    )
    return flagged.selectExpr(
        "event_id", "slot", "event_time", "event_date", "mark IS NOT NULL AS repaired"
    )


REPAIRED_SLOTS_SQL = f"""
WITH {EVENTS_CTE}, best AS (
    SELECT signature, slot AS listed_slot,
           CASE WHEN block_time BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(block_time * 1000000) END AS listed_time
    FROM signature_listings
    QUALIFY row_number() OVER (PARTITION BY signature ORDER BY slot DESC, listed_time DESC NULLS LAST) = 1)
SELECT event_id, coalesce(listed_slot, slot) AS slot, coalesce(listed_time, event_time) AS event_time,
       coalesce(listed_time, event_time)::DATE AS event_date, listed_slot IS NOT NULL AS repaired
FROM stored LEFT JOIN best ON if(stored.slot = 0, stored.signature, NULL) = best.signature"""


def redecode_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode stored fallbacks with the current IDLs, update those that succeed, and report each outcome."""
    dataset = Dataset(spark, folder)
    return maintenance.redecode_fallbacks(
        copy_event_store(dataset), dataset.catalog(with_prefixes=False)
    )


def rename_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the event prefix ``cobalt`` to ``indigo``, and report on each affected event."""
    return maintenance.rename_prefix(
        copy_event_store(Dataset(spark, folder)), "cobalt", "indigo"
    )


def adopt_six_column_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate stored events without their program id column, and report how each program id was recovered."""
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog().valid()
    store = new_store(dataset)
    legacy_events = dataset.read("stored_events").selectExpr(
        "event_id AS id",
        "slot",
        "signature",
        "event_name",
        "event_data AS data",
        "event_time AS timestamp",
    )
    adoption.adopt(store, legacy_events, catalog, dataset.read("signature_listings"))
    return adoption.build_adoption_report(store.read(), catalog)


def reindex_after_idl_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a store, reindex it with the candidate IDLs applied, and report the outcome for each event id."""
    dataset = Dataset(spark, folder)
    store = new_store(dataset)
    build_backfill(dataset, dataset.catalog()).run(store)
    # A reader is pinned to the revisions it started with, so this remains a snapshot from before the reindex.
    snapshot = store.read()
    idl_files = upgrades.merge_candidate_idls(
        dataset.idl_files(), dataset.read("idl_candidates")
    )
    upgrades.reindex(
        store,
        build_backfill(
            dataset, Catalog.load(idl_files, dataset.read("prefix_settings"))
        ),
    )
    old = select_with_payload(snapshot).selectExpr("event_id", "struct(*) AS old")
    new = select_with_payload(store.read()).selectExpr("event_id", "struct(*) AS new")
    outcome = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                      WHEN old = new THEN 'kept' ELSE 'updated' END AS outcome"""
    return (
        old.join(new, "event_id", "full")
        .selectExpr("coalesce(new, old) AS row", outcome)
        .select("row.*", "outcome")
    )


def publish_unsent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish unsent stored events to a copy of the queue, and read back the new records."""
    dataset = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "queue")
    queue = QueueTable(spark, f"{work_dir}/topics").create()
    queue.load(dataset.read("topic_messages"))
    publish_unsent(
        queue,
        dataset.read("stored_events"),
        f"{work_dir}/quarantine",
        datetime.now(timezone.utc),
    )
    published = queue.read().join(
        dataset.read("topic_messages").select(*queue.keys).distinct(),
        queue.keys,
        "left_anti",
    )
    return parse_records(published).select(
        "topic", "record_key", "program_id", "event_data"
    )


def restore_events_from_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Restore transactions that are in the queue but missing from the store, and return all stored events."""
    dataset = Dataset(spark, folder)
    store = copy_event_store(dataset)
    restore_from_queue(
        store, dataset.read("topic_messages"), scratch_folder(spark, "quarantine")
    )
    return store.read().selectExpr(*EVENT_COLUMNS, f"origin = '{RESTORED}' AS restored")


def store_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Expire old partitions, reload all events, run a backfill, and report the outcome for each event id."""
    dataset = Dataset(spark, folder)
    store = copy_event_store(dataset)
    store.expire(RETENTION_START_DATE)
    store.load(dataset.read("stored_events"))
    build_backfill(dataset, dataset.catalog()).run(store)
    outcome = f"if(origin = '{IMPORTED}', 'kept', 'added') AS outcome"
    stored = store.read().selectExpr("event_id", outcome, *EVENT_HEADER_COLUMNS[1:])
    return stored.unionByName(
        store.expired_ids().selectExpr("*", "'expired' AS outcome"),
        allowMissingColumns=True,
    )


def export_import_events(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored events as JSON documents, and return the re-imported rows."""
    work_dir = scratch_folder(spark, "export")
    export_events(
        Dataset(spark, folder).read("stored_events"),
        f"{work_dir}/documents",
        f"{work_dir}/quarantine",
    )
    return import_events(spark, f"{work_dir}/documents")


def external_database_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored events to an external database, and return insert counts per event name.

    The database URL comes from ``spark.slotmill.database.url``. If unset, a new SQLite file is created in the
    shared folder, which must then be on a mounted filesystem.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if url is None:
        work_dir = scratch_folder(spark, "database")
        location = urlsplit(files.qualify_path(spark, work_dir))
        if location.scheme != "file":
            raise ValueError(
                f"Set {DATABASE_SETTING}: SQLite cannot write to {location.scheme} storage."
            )
        files.make_folder(spark, work_dir)
        url = f"sqlite:{location.path}/events.db"
    return Database(url).create().deliver(Dataset(spark, folder).read("stored_events"))


def store_double_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events that the live indexer and a backfill stored under different ids."""
    return consistency.find_double_writes(Dataset(spark, folder).read("stored_events"))


def remove_double_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the live copy of each event that both indexers stored, and return the deduplicated store."""
    store = copy_event_store(Dataset(spark, folder))
    maintenance.remove_double_writes(store)
    return store.read().selectExpr(
        *EVENT_HEADER_COLUMNS, f"origin = '{BOTH}' AS had_live_copy"
    )


def unexplained_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored events whose id cannot be derived from their signature and name, with the ordinal search limit."""
    dataset = Dataset(spark, folder)
    chain_logs = dataset.read("chain_transactions").selectExpr(
        "get(signatures, 0) AS signature", "meta.log_messages AS logs"
    )
    logs = dataset.read("log_notifications").unionByName(
        chain_logs, allowMissingColumns=True
    )
    # The live indexer numbers events across all programs, so its ordinals are an upper bound on backfill ordinals.
    log_events = match_live_events(logs, dataset.catalog())
    return consistency.find_ids_without_ordinal(
        dataset.read("stored_events").select(*EVENT_HEADER_COLUMNS), log_events
    )


def compact_event_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a store whose live and backfilled rows were written separately, and return its daily statistics."""
    dataset = Dataset(spark, folder)
    store = new_store(dataset)
    for batch_filter in ("slot = 0", "slot != 0"):
        store.load(dataset.read("stored_events").filter(batch_filter))
    store.compact()
    return spark.sql(_STORE_DAYS_QUERY, store=store.read())


def event_id_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Find events that would get different ids from the live indexer and a backfill."""
    dataset = Dataset(spark, folder)
    catalog = dataset.catalog()
    live_logs = first_per_key(
        dataset.read("log_notifications").filter("err IS NULL"),
        ["signature"],
        ["notification_id"],
    )
    return consistency.find_id_divergence(
        build_backfill(dataset, catalog).matches(),
        match_live_events(live_logs, catalog.valid()),
    )


def topic_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each transaction's queue messages with its stored live events, and return the mismatches."""
    dataset = Dataset(spark, folder)
    return consistency.reconcile_queue(
        dataset.read("topic_messages"), dataset.read("stored_events")
    )


QUEUE_FINDINGS_SQL = """
WITH sent AS (
    SELECT record_key AS signature, topic AS event_name, count(DISTINCT (partition_no, record_offset)) AS sent
    FROM topic_messages WHERE record_key IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT signature, event_name, count(*) AS kept, count(*) FILTER (slot = 0) AS live FROM stored_events GROUP BY ALL),
paired AS (
    SELECT signature, event_name, coalesce(sent, 0) AS messages, coalesce(kept, 0) AS stored_rows,
           coalesce(live, 0) AS live_rows
    FROM sent FULL JOIN kept USING (signature, event_name))
SELECT *, CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN messages = 0 THEN 'not_published'
               WHEN messages > live_rows THEN 'extra_messages' ELSE 'missing_messages' END AS finding
FROM paired WHERE messages != live_rows"""
