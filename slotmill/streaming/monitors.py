"""Streaming tables that monitor the indexer: event counts and rates, health alerts and throttling.

None of them uses a watermark. Late rows are always included and may update previously written results.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmill.analytics.health import (
    CALL_COUNTERS,
    HEALTHY,
    IS_THROTTLED,
    HealthThresholds,
)
from slotmill.functions.fallbacks import with_fallback_parts
from slotmill.functions.times import period_start
from slotmill.sinks.keyed import KeyedTable
from slotmill.sinks.totals import RunningTotals
from slotmill.streaming.runner import Schedule, start, start_distinct


class DailyCounts(KeyedTable):
    """Counts of events, live events and fallbacks per UTC day and event name."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "day_start timestamp, event_name string, events bigint, live_events bigint, fallbacks bigint"
        super().__init__(spark, path, schema, ["day_start", "event_name"])

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query over stored events that upserts the counts updated by each micro-batch."""
        day_start = period_start("event_time", timedelta(days=1)).alias("day_start")
        counts = (
            with_fallback_parts(events)
            .groupBy(day_start, "event_name")
            .agg(
                F.expr("count(*) AS events"),
                F.expr("count_if(slot = 0) AS live_events"),
                F.expr("count(fallback_hex) AS fallbacks"),
            )
        )
        return start(counts, self.upsert, schedule, "update")


class EventRates(KeyedTable):
    """Event counts and rates per program and event name over sliding windows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "window_start timestamp, program_id string, event_name string, events bigint, events_per_second double"
        super().__init__(
            spark, path, schema, ["window_start", "program_id", "event_name"]
        )

    def start(
        self,
        events: DataFrame,
        schedule: Schedule,
        window_duration: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=30),
    ) -> StreamingQuery:
        """Start a streaming query that upserts the windows updated by each micro-batch. Events need not be decoded."""
        window_seconds = int(window_duration.total_seconds())
        window = F.window(
            "event_time",
            f"{window_seconds} seconds",
            f"{int(step.total_seconds())} seconds",
        )
        counts = events.groupBy(window, "program_id", "event_name").agg(
            F.expr("count(*) AS events")
        )
        rates = counts.selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            f"events / {window_seconds} AS events_per_second",
        )
        return start(rates, self.upsert, schedule, "update")


class HealthAlerts(KeyedTable):
    """Health status per run at the end of each hour with activity; :meth:`alerts` returns the status changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: HealthThresholds = HealthThresholds(),
    ):
        counters_ddl = ", ".join(
            f"{name} bigint, hour_{name} bigint" for name in CALL_COUNTERS
        )
        schema = f"run_id bigint, hour_start timestamp, previous_status string, status string, {counters_ddl}"
        super().__init__(spark, path, schema, ["run_id", "hour_start"])
        self.limits = thresholds

    def start(self, operations: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that updates health statuses from the deduplicated operations log."""
        projected = operations.select("op_id", "run_id", "op_time", "kind", "failed")
        return start_distinct(projected, self._rate_batch, schedule)

    def alerts(self) -> DataFrame:
        """Return the hours in which a run's status differs from its previous status."""
        status_changes = self.read().filter("status != previous_status")
        return status_changes.select(
            *self.keys, "previous_status", "status", *CALL_COUNTERS
        )

    def _rate_batch(self, operations: DataFrame, batch_id: int) -> None:
        """Recompute the status of each run in the batch from its earliest changed hour onward.

        Operations are pre-aggregated, so the window functions process one row per run and hour.
        """
        batch_counts = operations.groupBy(
            "run_id", period_start("op_time", timedelta(hours=1)).alias("hour_start")
        ).agg(
            *(
                F.expr(f"count_if({condition}) AS hour_{name}")
                for name, condition in CALL_COUNTERS.items()
            )
        )
        run_window = Window.partitionBy("run_id").orderBy("hour_start")
        with self.with_earlier_rows(batch_counts, batch_id, ["run_id"]) as combined:
            hourly_counts = combined.groupBy(*self.keys).agg(
                F.expr("max(changed) AS changed"),
                *(F.expr(f"sum(hour_{name}) AS hour_{name}") for name in CALL_COUNTERS),
            )
            statuses = (
                hourly_counts.withColumns(
                    {
                        name: F.sum(f"hour_{name}").over(run_window)
                        for name in CALL_COUNTERS
                    }
                )
                .withColumns(
                    {
                        "status": self.limits.status(),
                        "changed": F.max("changed").over(run_window),
                    }
                )
                .withColumn(
                    "previous_status", F.lag("status", 1, HEALTHY).over(run_window)
                )
            )
            self.upsert(statuses.filter("changed").drop("changed"), batch_id)


class ThrottlingBursts(RunningTotals):
    """Bursts of RPC throttling per run: sequences of throttled calls less than ``gap`` apart.

    Calls are aggregated into tumbling windows of length ``gap``. Calls in the same window always belong to the same
    burst, so bursts are sessionized from one row per window. A late call can merge two bursts.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        schema = "run_id bigint, period timestamp, first_hit timestamp, last_hit timestamp, hits bigint"
        aggregations = {"first_hit": "min", "last_hit": "max", "hits": "sum"}
        super().__init__(spark, path, schema, ["run_id", "period"], aggregations)
        self.gap = gap

    def start(self, operations: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a streaming query that aggregates deduplicated throttled calls from the operations log."""
        throttled_calls = operations.filter(IS_THROTTLED).select(
            "op_id", "run_id", "op_time"
        )
        return start_distinct(throttled_calls, self._add_batch, schedule)

    def bursts(self) -> DataFrame:
        """Return one row per burst, with the times of its first and last throttled calls and the call count."""
        over_clause = "OVER (PARTITION BY run_id ORDER BY period)"
        gap_micros = (
            f"unix_micros(first_hit) - unix_micros(lag(last_hit) {over_clause})"
        )
        is_new_burst = (
            f"if({gap_micros} < {self.gap // timedelta(microseconds=1)}, 0, 1)"
        )
        sessionized = (
            self.read()
            .selectExpr("*", f"{is_new_burst} AS opens")
            .selectExpr("*", f"sum(opens) {over_clause} AS burst")
        )
        return (
            sessionized.groupBy("run_id", "burst")
            .agg(
                F.expr("min(first_hit) AS first_hit"),
                F.expr("max(last_hit) AS last_hit"),
                F.expr("sum(hits) AS hits"),
            )
            .drop("burst")
        )

    def _add_batch(self, throttled_calls: DataFrame, batch_id: int) -> None:
        period_stats = throttled_calls.groupBy(
            "run_id", period_start("op_time", self.gap).alias("period")
        ).agg(
            F.expr("min(op_time) AS first_hit"),
            F.expr("max(op_time) AS last_hit"),
            F.expr("count(*) AS hits"),
        )
        self.accumulate(period_stats, batch_id)
