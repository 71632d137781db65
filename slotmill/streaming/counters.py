"""Live indexer counters, published as a JSON snapshot after each micro-batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from slotmill import files
from slotmill.journal import Journal
from slotmill.operators.evaluation import materialize
from slotmill.sinks.table import Table, Transform

SCALAR_COUNTERS = (
    "transactions_total",
    "transactions_failed",
    "events_total",
    "decode_failures",
    "db_inserts",
    "duplicate_events",
)
MAP_COUNTERS = ("events_by_program", "events_by_type")


def feed_metrics() -> Sequence[Column]:
    """Return the metrics to observe on notifications before decoding."""
    return F.expr("count(*) AS transactions_total"), F.expr(
        "count(err) AS transactions_failed"
    )


class Counters:
    """Counters for one indexer, stored in ``folder``. The indexer must write through :attr:`store`.

    A replayed batch is counted only once. Its events may already be stored, so insert counts are recorded by the
    store in each commit rather than derived from the batch.
    """

    def __init__(self, store: Table, folder: str):
        self.spark = store.spark
        self.published = Journal(self.spark, files.qualify_path(self.spark, folder))
        self.store = store.counting_as(self.published.folder)

    @contextmanager
    def counting(
        self, notifications: DataFrame, batch_id: int, decode: Transform
    ) -> Iterator[DataFrame]:
        """Yield a batch's decoded events for the caller to store, then publish the updated counters.

        The batch is read, decoded and counted in a single pass.
        """
        with files.temporary_folder(self.spark, "batch") as staging_dir:
            observation = Observation()
            events = materialize(
                decode(notifications.observe(observation, *feed_metrics())), staging_dir
            )
            yield events
            version = len(self.published)
            if (previous := self.published.read(version - 1)).get(
                "batch_id"
            ) != batch_id:
                self.published.add(
                    version,
                    {
                        "batch_id": batch_id,
                        **self._after(previous, observation.get, events),
                    },
                )

    def read(self) -> DataFrame:
        """Return the latest snapshot as ``(counter, label, total)`` rows, or zeros before the first batch."""
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in SCALAR_COUNTERS),
                *(f"{name} map<string, bigint>" for name in MAP_COUNTERS),
            ]
        )
        paths = [
            self.published.path(version) for version in range(len(self.published))[-1:]
        ]
        snapshot_df = self.spark.read.schema(schema).json(paths)
        scalars_sql = ", ".join(
            f"'{name}', map('all', coalesce(first({name}), 0))"
            for name in SCALAR_COUNTERS
        )
        maps_sql = ", ".join(f"'{name}', first({name})" for name in MAP_COUNTERS)
        nested_df = snapshot_df.agg(
            F.expr(f"map({scalars_sql}, {maps_sql}) AS counters")
        )
        counters_df = nested_df.selectExpr("explode(counters) AS (counter, labels)")
        return counters_df.selectExpr("counter", "explode(labels) AS (label, total)")

    def _after(self, previous: dict, batch_metrics: dict, events: DataFrame) -> dict:
        totals = Counter(
            {
                name: previous.get(name, 0) + batch_metrics.get(name, 0)
                for name in SCALAR_COUNTERS
            }
        )
        by_program, by_type = (Counter(previous.get(name)) for name in MAP_COUNTERS)
        # Safe to collect: the number of event types is bounded by the catalog.
        event_counts = events.groupBy("program_id", "event_name").agg(
            F.count("*"), F.count("fault_reason")
        )
        for program_id, event_name, count, failures in event_counts.collect():
            totals.update(events_total=count, decode_failures=failures)
            by_program[program_id] += count
            by_type[event_name] += count
        totals["db_inserts"] = self.store.added_by(self.published.folder)
        totals["duplicate_events"] = totals["events_total"] - totals["db_inserts"]
        return {**totals, **dict(zip(MAP_COUNTERS, (by_program, by_type)))}
