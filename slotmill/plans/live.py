"""Live indexing. Ingested notifications are streamed directly from their source files in ID order."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.applications import beside
from slotmill.catalog.registry import Catalog
from slotmill.functions.fallbacks import split_fallbacks
from slotmill.functions.times import timestamp_literal_sql
from slotmill.indexing.maintenance import redecode_fallbacks
from slotmill.indexing.numbering import match_live_events
from slotmill.operators.evaluation import materialize
from slotmill.plans.shared import (
    build_backfill,
    build_feed,
    copy_event_store,
    new_schedule,
    new_store,
    select_with_payload,
    select_with_provenance,
)
from slotmill.session import scratch_folder
from slotmill.sinks.documents import DocumentStore
from slotmill.sinks.store import BOTH, EventStore
from slotmill.sinks.table import Table
from slotmill.sinks.topics import TopicFolder
from slotmill.sources.frames import FrameLanding
from slotmill.sources.schemas import EVENT_HEADER_COLUMNS, STORED_EVENTS
from slotmill.sources.tables import Dataset
from slotmill.sources.topics import parse_records
from slotmill.streaming.counters import Counters
from slotmill.streaming.live import LiveIndexer, notification_table, start_deduplication

BACKFILL_START_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _index_feed(
    data: Dataset, indexer: LiveIndexer, with_restart: bool = False, where: str = "true"
) -> None:
    """Index the feed. If ``with_restart`` is set, stop after the first batch and resume from the checkpoint."""
    feed = build_feed(data, "log_notifications", "notification_id", where)
    schedule = new_schedule(data)
    for max_batches in (1, None) if with_restart else (None,):
        feed.start(indexer.index_batch, schedule, max_batches).awaitTermination()


def live_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed into an empty store and return the stored events."""
    data = Dataset(spark, folder)
    store_path = scratch_folder(spark, "store")
    indexer = LiveIndexer.configure(
        spark,
        idl_folder=data.path("idl_files"),
        prefixes=data.read("prefix_settings"),
        store=store_path,
    )
    _index_feed(data, indexer)
    return select_with_payload(EventStore(spark, store_path).read())


def live_index_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Index half of the feed into a populated store, then restart the stream and index the rest."""
    data = Dataset(spark, folder)
    store = copy_event_store(data)
    _index_feed(data, LiveIndexer(data.catalog().valid(), store), with_restart=True)
    return select_with_provenance(store.read())


def live_index_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed into a populated store across a restart, and return the latest published counters."""
    data = Dataset(spark, folder)
    counters_path = scratch_folder(spark, "counters")
    store = copy_event_store(data)
    _index_feed(
        data,
        LiveIndexer(data.catalog().valid(), store, counters=counters_path),
        with_restart=True,
    )
    return Counters(store, counters_path).read()


def live_topic_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed with topic publishing enabled, and return the published records as a consumer reads them."""
    data = Dataset(spark, folder)
    topics = TopicFolder(spark, scratch_folder(spark, "topics")).create()
    indexer = LiveIndexer(
        data.catalog().valid(), new_store(data), publish=topics.publish
    )
    indexer.start(
        data.stream("log_notifications"), new_schedule(data)
    ).awaitTermination()
    records = split_fallbacks(parse_records(topics.records()))
    return records.selectExpr(
        "topic", "record_key", "program_id", "event_data", "time_text AS sent_at"
    )


def shared_store_first_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill into the live indexer's store while the feed is paused, and report which writer inserted each row."""
    data = Dataset(spark, folder)
    catalog, store = data.catalog(), new_store(data)
    indexer = LiveIndexer(catalog.valid(), store)
    after_start = f"received_at >= {timestamp_literal_sql(BACKFILL_START_TIME)}"
    _index_feed(data, indexer, where=f"NOT {after_start}")
    build_backfill(data, catalog).run(store)
    _index_feed(data, indexer, where=after_start)
    return store.read().selectExpr(*EVENT_HEADER_COLUMNS, "origin AS writer")


def _backfill_and_repair(spark: SparkSession, folder: str, store_path: str) -> None:
    data = Dataset(spark, folder)
    store = EventStore(spark, store_path)
    catalog = data.catalog()
    build_backfill(data, catalog).run(store.working_ahead())
    redecode_fallbacks(store, catalog)


def _get_event_origins(data: Dataset, catalog: Catalog) -> DataFrame:
    live_events = match_live_events(
        data.read("log_notifications"), catalog.valid()
    ).select("event_id", "origin")
    grouped = live_events.union(
        build_backfill(data, catalog).matches().select("event_id", "origin")
    ).groupBy("event_id")
    return grouped.agg(
        F.expr(f"if(min(origin) = max(origin), min(origin), '{BOTH}') AS offered_by")
    )


def concurrent_store_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed while a second application backfills and repairs the same store, and return the stored events.

    Write order is nondeterministic, so ``origin`` reports which writers produce each event ID, not which wrote it first.
    """
    data = Dataset(spark, folder)
    store = new_store(data)
    with ExitStack() as stack:
        # The second application starts during the load. Hold the lock so it cannot write until the load finishes.
        with store.turn():
            stack.enter_context(beside(spark, _backfill_and_repair, folder, store.path))
            store.load(data.read("stored_events"))
        catalog = data.catalog()
        _index_feed(data, LiveIndexer(catalog.valid(), store))
        origins = materialize(_get_event_origins(data, catalog))

    initial_hashes = data.read("stored_events").selectExpr(
        "event_id", "md5(event_data) AS earlier"
    )
    final_events = store.read().selectExpr(
        *EVENT_HEADER_COLUMNS, "md5(event_data) AS now"
    )
    return (
        final_events.join(initial_hashes, "event_id", "left")
        .join(origins, "event_id", "left")
        .selectExpr(
            *EVENT_HEADER_COLUMNS,
            "nvl2(earlier, 'stored', offered_by) AS origin",
            "(earlier != now) IS TRUE repaired",
        )
    )


def ingest_log_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest notifications from raw subscription frames across a restart, and return each frame's outcome."""
    data = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "frames")
    landing = FrameLanding.at(
        spark, f"{work_dir}/notifications", f"{work_dir}/quarantine"
    )
    schedule = new_schedule(data)
    for max_batches in (1, None):
        build_feed(data, "log_frames", "frame_id").start(
            landing.land_batch, schedule, max_batches
        ).awaitTermination()
    return landing.outcomes()


def document_store_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed into a JSON document store with signature as its unique key, and return the documents."""
    data = Dataset(spark, folder)
    document_store = DocumentStore(spark, scratch_folder(spark, "documents")).create()
    _index_feed(data, LiveIndexer(data.catalog().valid(), document_store))
    return select_with_payload(document_store.read())


def stream_slot_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Index the feed, enriching events with the slot and block time from their signature listing."""
    data = Dataset(spark, folder)
    store = Table(
        spark,
        scratch_folder(spark, "store"),
        f"{STORED_EVENTS}, is_listed boolean",
        ["event_id"],
    ).create()
    _index_feed(
        data,
        LiveIndexer(
            data.catalog().valid(), store, listings=data.read("signature_listings")
        ),
    )
    return store.read().select(
        "event_id", "signature", "event_name", "slot", "event_time", "is_listed"
    )


def stream_dedup_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate notifications across a restart, keeping the first successful one per transaction."""
    data = Dataset(spark, folder)
    dedup_table = notification_table(spark, scratch_folder(spark, "kept"))
    schedule = new_schedule(data, "log_notifications")
    for notifications in build_feed(
        data, "log_notifications", "notification_id"
    ).streams(schedule):
        start_deduplication(notifications, dedup_table, schedule).awaitTermination()
    return dedup_table.read().selectExpr(
        "signature", "notification_id", "received_at", "size(logs) AS line_count"
    )


FIRST_NOTIFICATIONS_SQL = """
SELECT signature, notification_id, timezone('UTC', received_at) AS received_at, len(logs)::INT AS line_count
FROM log_notifications WHERE err IS NULL
QUALIFY notification_id = min(notification_id) OVER (PARTITION BY signature)"""
