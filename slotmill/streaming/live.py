"""The live indexer, which decodes, stores and publishes events from a stream of log notifications."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import with_event_data
from slotmill.indexing.listings import with_chain_position
from slotmill.indexing.numbering import ARRIVAL_ORDER, match_live_events
from slotmill.operators.evaluation import cached
from slotmill.operators.joins import prefilter_by_keys
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.table import Table, Transform, unchanged
from slotmill.sinks.targets import EventTarget, open_target
from slotmill.sources.idl_folder import read_idl_files
from slotmill.sources.schemas import LOG_NOTIFICATIONS
from slotmill.streaming.counters import Counters, feed_metrics
from slotmill.streaming.feed import ROWS_PER_BATCH, Feed
from slotmill.streaming.runner import (
    BatchSink,
    Schedule,
    start,
    start_deduplicated_within_window,
)

log = logging.getLogger(__name__)

FEED_METRICS = "feed"
DEDUP_WINDOW = timedelta(minutes=10)


@dataclass(frozen=True)
class LiveIndexer:
    """Stores each event once. The store deduplicates by ID, so duplicates are ignored however late they arrive.

    ``publish`` receives every decoded event after it is stored, including duplicates. With ``listings``, events
    are stored with their on-chain slot and block time where available.

    ``counters`` is the folder to publish :class:`Counters` to, and requires a file-based store.
    """

    catalog: Catalog
    store: EventTarget
    publish: BatchSink | None = None
    listings: DataFrame | None = None
    refuse_negatives: bool = False
    notifications_per_insert: int | None = None
    counters: str | None = None

    def __post_init__(self) -> None:
        if self.counters and not isinstance(self.store, Table):
            raise ValueError(
                "Only a store of files can tally its inserts, so counters need one."
            )

    @classmethod
    def configure(
        cls,
        spark: SparkSession,
        *,
        idl_folder: str,
        store: str,
        prefixes: DataFrame | str = "",
        **options,
    ) -> LiveIndexer:
        """Load the IDLs and create the store if it does not exist. Invalid files and IDs are logged and skipped."""
        catalog = Catalog.load(read_idl_files(spark, idl_folder), prefixes).valid()
        return cls(catalog, open_target(spark, store), **options)

    def follow(
        self, spark: SparkSession, source_path: str, schedule: Schedule
    ) -> StreamingQuery:
        """Index new files in a folder by ascending ID, with at most ``notifications_per_insert`` rows per batch."""
        batch_size = self.notifications_per_insert or ROWS_PER_BATCH
        return Feed(
            spark, source_path, LOG_NOTIFICATIONS, "notification_id", batch_size
        ).start(self.index_batch, schedule)

    def start(self, notifications: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Index any stream of notifications. With counters enabled, progress reports include the ``feed`` metrics."""
        observed_df = (
            notifications.observe(FEED_METRICS, *feed_metrics())
            if self.counters
            else notifications
        )
        return start(observed_df, self.index_batch, schedule)

    def index_batch(self, notifications: DataFrame, batch_id: int) -> None:
        """Index one micro-batch. Writes to the store and the counters are idempotent.

        Unless publishing or counters are enabled, only events missing from the store are decoded.
        """
        if self.counters:
            counters = Counters(self.store, self.counters)
            with counters.counting(notifications, batch_id, self._events) as events:
                inserted_count = self._store_and_publish(
                    counters.store, events, batch_id
                )
        elif self.publish:
            with cached(self._events(notifications)) as events:
                inserted_count = self._store_and_publish(self.store, events, batch_id)
        else:
            inserted_count = self._store(
                self.store,
                match_live_events(notifications, self.catalog),
                self._decoded,
            )
        log.info("Batch %d added %d events", batch_id, inserted_count)

    def _store_and_publish(
        self, store: EventTarget, events: DataFrame, batch_id: int
    ) -> int:
        inserted_count = self._store(store, events, unchanged)
        if self.publish:
            self.publish(events, batch_id)
        return inserted_count

    def _store(
        self, store: EventTarget, events: DataFrame, transform: Transform
    ) -> int:
        deduplicated_df = first_per_key(events, store.keys, ARRIVAL_ORDER)
        if self.listings is None:
            return store.insert(deduplicated_df, transform)
        with cached(deduplicated_df):
            return store.insert(
                with_chain_position(
                    deduplicated_df,
                    prefilter_by_keys(self.listings, deduplicated_df, ["signature"]),
                ),
                transform,
            )

    def _events(self, notifications: DataFrame) -> DataFrame:
        return self._decoded(match_live_events(notifications, self.catalog))

    def _decoded(self, matches: DataFrame) -> DataFrame:
        return with_event_data(
            matches, self.catalog, F.col("event_time"), self.refuse_negatives
        )


def notification_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`start_deduplication`, creating it if it does not exist."""
    return Table(spark, path, LOG_NOTIFICATIONS, keys=["signature"]).create()


def start_deduplication(
    notifications: DataFrame,
    target_table: Table,
    schedule: Schedule,
    memory: timedelta = DEDUP_WINDOW,
) -> StreamingQuery:
    """Append the first successful notification for each signature to ``target_table``.

    Duplicates within the ``memory`` window are dropped using streaming state, which then expires. Later duplicates
    are dropped by the key check in ``target_table``.
    """
    successful_df = notifications.filter("err IS NULL")
    return start_deduplicated_within_window(
        successful_df,
        "signature",
        "notification_id",
        memory,
        lambda batch_df, batch_id: target_table.insert(batch_df),
        schedule,
    )
