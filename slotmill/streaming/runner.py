"""Helpers for starting checkpointed streaming queries with a caller-provided ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmill.session import overridden

BatchSink = Callable[[DataFrame, int], object]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as ``"10 seconds"``, the query runs until stopped. Without one, it processes all available
    data and terminates. Either way, a restart resumes from the checkpoint at ``progress``. ``state_partitions`` defaults
    to the session's number of shuffle partitions and cannot be changed after the first start.
    """

    progress: str
    interval: str | None = None
    state_partitions: int | None = None


def start(
    stream: DataFrame, sink: BatchSink, schedule: Schedule, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``sink``. The last batch is replayed after a failure."""
    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(sink).trigger(**trigger)
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(schedule.state_partitions)}
        if schedule.state_partitions
        else {}
    )
    with overridden(stream.sparkSession, shuffle_conf):
        return writer.start(
            outputMode=output_mode, checkpointLocation=schedule.progress
        )


def start_distinct(
    stream: DataFrame, sink: BatchSink, schedule: Schedule
) -> StreamingQuery:
    """Like :func:`start`, but ``sink`` receives each distinct row once, however late its duplicates arrive.

    ``dropDuplicates`` would send every duplicate of a hot row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if all its occurrences have the current batch timestamp. There is no watermark,
    so state grows without bound and is stored on disk in RocksDB.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    new_rows = (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    with overridden(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start(new_rows, sink, schedule, "update")


def start_deduplicated_within_window(
    stream: DataFrame,
    key_col: str,
    order_col: str,
    retention: timedelta,
    sink: BatchSink,
    schedule: Schedule,
) -> StreamingQuery:
    """Like :func:`start`, but emit only the first row per key by ``order_col``, deduplicating within ``retention``.

    State uses processing time rather than event time, so no row is dropped as late. It is stored in sliding windows
    of twice ``retention``; the older of a row's two windows determines whether it is emitted, and then expires. Using
    an aggregation combines duplicates of a hot key before the shuffle and makes the choice among them deterministic.
    """
    seconds = max(1, int(retention.total_seconds()))
    watermarked = stream.withColumn("_batch_time", F.current_timestamp()).withWatermark(
        "_batch_time", f"{seconds} seconds"
    )
    windowed = watermarked.withColumn(
        "_window",
        F.window("_batch_time", f"{2 * seconds} seconds", f"{seconds} seconds"),
    )
    is_older_window = F.expr(
        f"unix_seconds(_batch_time) >= unix_seconds(_window.start) + {seconds}"
    )
    aggregated = windowed.groupBy(key_col, "_window").agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        F.min_by(F.when(is_older_window, F.struct(*stream.columns)), order_col).alias(
            "_row"
        ),
    )
    with overridden(
        stream.sparkSession,
        _ROCKSDB_STATE_SETTINGS
        | {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    ):
        return start(
            aggregated.filter("_is_new AND _row IS NOT NULL").select("_row.*"),
            sink,
            schedule,
            "update",
        )
