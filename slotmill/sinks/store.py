"""The event store: Parquet partitioned by UTC day, with one row per ``event_id``.

Inserts append files. Updates are copy-on-write: affected partitions are rewritten under a new ``revision`` folder,
and the commit switches to them. Nothing is overwritten, so a failed update has no effect and readers never see a
partial update.

Each commit also records the slot range, time range and counts of every partition, which lookups use for partition
pruning. Within a partition, signature lookups use a Bloom filter per row group. Payloads are stored twice: as raw
text, and parsed into the VARIANT column ``data``, whose common fields are shredded into separate Parquet columns.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from datetime import date, datetime, time
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import files
from slotmill.analytics import lookups
from slotmill.functions.json_values import with_json
from slotmill.functions.times import micros, utc_day
from slotmill.operators.evaluation import run_concurrently
from slotmill.operators.joins import fits_broadcast, is_large
from slotmill.sinks.catalog_table import CatalogTable
from slotmill.sinks.days import (
    DATE_PARTITION_EXPR,
    FIRST_REVISION,
    DayPartition,
    latest,
    summarise,
)
from slotmill.sinks.table import Table, in_turn
from slotmill.sinks.writing import build_append_writer, rebalance_for_write
from slotmill.sources.schemas import EVENT_COLUMNS, STORED_EVENTS

# Values of the origin column, which records the source of each row.
LIVE = "live"
BACKFILL = "backfill"
BOTH = "both"
IMPORTED = "import"
RESTORED = "queue"

_STORE_SCHEMA = f"{STORED_EVENTS}, origin string, data variant, event_date date"
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#signature": "true",
    "parquet.bloom.filter.fpp#signature": "0.001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#signature": "12",
}


class EventStore(Table):
    """A table of the seven event columns plus ``origin`` and ``event_date``.

    If ``table`` is given, :meth:`create` registers the store in the Spark catalog under that name. From then on, every
    writer that shares the catalog keeps the table in sync.
    """

    def __init__(self, spark: SparkSession, path: str, table: str | None = None):
        schema = f"{_STORE_SCHEMA}, revision string"
        super().__init__(
            spark,
            path,
            schema,
            keys=["event_id"],
            partition_by=["event_date", "revision"],
        )
        self.table = table

    def create(self) -> Self:
        super().create()
        if self.table:
            CatalogTable(self.spark, self.table, self.path).declare(_STORE_SCHEMA)
            with self._changing() as state:
                state["tables"] = sorted({self.table, *state.get("tables", ())})
        return self

    def days(self) -> list[DayPartition]:
        """Return the current metadata for each daily partition."""
        if not len(self.commits) and files.has_data(self.spark, self.path):
            with self.turn():
                return _get_day_partitions(self.commits.latest())
        return _get_day_partitions(self.commits.latest())

    def read(self, parsed: bool = False) -> DataFrame:
        """Return all events. If ``parsed``, include ``data``, which is null where ``event_data`` is not valid JSON."""
        return self._read_days(self.days(), parsed)

    def by_signatures(self, signatures: Collection[str] | DataFrame) -> DataFrame:
        """Return events for the given transaction signatures. Small lookups use Bloom filters to skip row groups."""
        return lookups.by_signatures(self.read(), signatures)

    def by_slot_range(self, first_slot: int, last_slot: int) -> DataFrame:
        """Return events in an inclusive slot range, oldest first. Slot 0 matches live rows."""
        days = [day for day in self.days() if day.may_hold_slots(first_slot, last_slot)]
        return lookups.by_slot_range(self._read_days(days), first_slot, last_slot)

    def by_time_range(self, start: datetime, end: datetime) -> DataFrame:
        """Return events from ``start`` (inclusive) to ``end`` (exclusive)."""
        days = [
            day
            for day in self.days()
            if day.may_hold_times(micros(start), micros(end) - 1)
        ]
        return lookups.by_time_range(self._read_days(days), start, end)

    def most_recent(self, limit: int = 100) -> DataFrame:
        """Return up to ``limit`` of the most recent events, newest first."""
        return lookups.most_recent(self._read_days(latest(self.days(), limit)), limit)

    def load(self, events: DataFrame) -> int:
        """Import events from another store, skipping ids that already exist."""
        return self.insert(events.withColumn("origin", F.lit(IMPORTED)))

    def update(self, upserts: DataFrame, removed_ids: DataFrame | None = None) -> None:
        """Atomically upsert rows by ``event_id`` and delete ``removed_ids``.

        Only affected partitions are rewritten. Expired ids stay expired. The inputs are evaluated several times,
        so materialize them first.
        """
        with self._changing() as state:
            upserts, key_index = self._unexpired(
                _with_event_date(upserts), state
            ), self.key_table(state)
            ids = upserts.select(*self.keys)
            if removed_ids is not None and not removed_ids.isEmpty():
                removed_ids = self._unexpired(removed_ids.select(*self.keys), state)
                ids = ids.union(removed_ids)
                key_index.remove(removed_ids)
            stored = self._read_days(_get_day_partitions(state))
            if is_large(stored) and fits_broadcast(ids):
                ids = F.broadcast(ids)
            affected = (
                stored.join(ids, self.keys, "left_semi")
                .select("event_date")
                .union(upserts.select("event_date"))
            )
            if dates := _collect_event_dates(affected):
                existing_rows = self._read_days(
                    day for day in _get_day_partitions(state) if day.date in dates
                )
                with key_index.absent(upserts) as new_rows:
                    rows = existing_rows.join(ids, self.keys, "left_anti").unionByName(
                        upserts
                    )
                    run_concurrently(
                        self.spark,
                        [
                            lambda: key_index.add(new_rows),
                            lambda: self._replace_days(dates, rows, state),
                        ],
                    )

    def compact(self, small_file_bytes: int = 8 << 20) -> list[str]:
        """Compact partitions that consist of multiple, mostly small files, and return their dates."""
        with self._changing() as state:
            stored = self._read_days(_get_day_partitions(state))
            file_sizes = stored.select(
                "event_date", "_metadata.file_path", "_metadata.file_size"
            ).distinct()
            small_count_sql = f"count_if(file_size < {small_file_bytes})"
            fragmentation = file_sizes.groupBy("event_date").agg(
                F.expr(f"{small_count_sql} > greatest(1, count(*) / 2) AS scattered")
            )
            if dates := _collect_event_dates(fragmentation.filter("scattered")):
                self._replace_days(
                    dates,
                    self._read_days(
                        day for day in _get_day_partitions(state) if day.date in dates
                    ),
                    state,
                )
            return dates

    def expire(self, before: date) -> list[str]:
        """Drop partitions dated earlier than ``before``, and return their dates.

        A single commit drops the partitions and records their event ids, which are permanently treated as duplicates.
        The partitions' folders are then listed by :meth:`superseded_folders`.
        """
        cutoff_micros = micros(datetime.combine(before, time()))
        with self._changing() as state:
            if expired_days := [
                day
                for day in _get_day_partitions(state)
                if day.times and day.times[1] < cutoff_micros
            ]:
                revision = _new_revision()
                ids = self._read_days(expired_days).select(*self.keys).hint("rebalance")
                ids.write.parquet(f"{self.path}/_expired/{revision}")
                state["expired"] = [*state.get("expired", ()), revision]
                _update_day_partitions(
                    state, [DayPartition(day.date, revision) for day in expired_days]
                )
            return [day.date for day in expired_days]

    def expired_ids(self) -> DataFrame:
        """Return the ``event_id`` of every expired event."""
        folders = [
            f"{self.path}/_expired/{name}"
            for name in self.commits.latest().get("expired", ())
        ]
        return self.spark.read.schema("event_id string").parquet(*folders)

    @in_turn
    def superseded_folders(self) -> list[str]:
        active = {day.folder for day in self.days()}
        return super().superseded_folders() + [
            f"{self.path}/{day}/{revision}"
            for day in files.list_subfolders(self.spark, self.path)
            if day.startswith("event_date=")
            for revision in files.list_subfolders(self.spark, f"{self.path}/{day}")
            if f"{day}/{revision}" not in active
        ]

    def _unexpired(self, rows: DataFrame, state: dict) -> DataFrame:
        return (
            rows.join(self.expired_ids(), self.keys, "left_anti")
            if state.get("expired")
            else rows
        )

    def _read_days(
        self, days: Iterable[DayPartition], parsed: bool = False
    ) -> DataFrame:
        """Read the given partitions, listing only their folders.

        The glob skips any partition whose first files are still being moved from staging.
        """
        folders = ",".join(day.folder for day in days if day.events)
        paths = (
            files.matching(self.spark, f"{self.path}/{{{folders}}}") if folders else []
        )
        events = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return events.drop("revision") if parsed else events.drop("revision", "data")

    def _replace_days(self, dates: list[str], rows: DataFrame, state: dict) -> None:
        revision = _new_revision()
        self._write(
            rebalance_for_write(
                _with_event_date(rows).withColumn("revision", F.lit(revision)),
                self.partition_by,
            ),
            self.path,
        )
        written_rows = self._read_days(
            DayPartition(date, revision, events=1) for date in dates
        )
        _update_day_partitions(state, [DayPartition(date, revision) for date in dates])
        _update_day_partitions(
            state, summarise(written_rows.withColumn("revision", F.lit(revision)))
        )

    def _take_over(self, state: dict) -> None:
        """Migrate a store from the legacy format, which used a revisions folder instead of a commit log."""
        folder = f"{self.path}/_revisions"
        versions = [
            int(name.split(".")[0])
            for name in files.get_file_sizes(self.spark, folder)
            if name.endswith(".json")
        ]
        revisions = (
            json.loads(files.read_bytes(self.spark, f"{folder}/{max(versions)}.json"))
            if versions
            else {}
        )
        rows = self._read(self.path).filter(
            F.col("revision") == _revision_by_date(revisions)
        )
        self.key_table(state).add(rows)
        self._replace_days(_collect_event_dates(rows), rows, state)

    def _account_for(self, written_rows: DataFrame, state: dict) -> None:
        _, partition_stats = run_concurrently(
            self.spark,
            [
                lambda: self.key_table(state).add(written_rows),
                lambda: summarise(written_rows),
            ],
        )
        _update_day_partitions(state, partition_stats, DayPartition.plus)

    def _publish(self, state: dict) -> None:
        super()._publish(state)
        for name in state.get("tables", ()):
            table = CatalogTable(self.spark, name, self.path)
            table.follow(
                len(self.commits) - 1,
                lambda version: _get_day_partitions(self.commits.read(version)),
            )

    def _stored_form(self, rows: DataFrame, state: dict) -> DataFrame:
        revisions = {
            day.date: day.revision
            for day in _get_day_partitions(state)
            if day.revision != FIRST_REVISION
        }
        return _with_event_date(rows).withColumn(
            "revision", _revision_by_date(revisions)
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Sorting lets Parquet statistics skip most of a partition when filtering by name or slot range. Spark infers
        # the VARIANT shredding schema from a file's first rows, so 1 in 64 ids sorts first as a representative sample.
        name_sort_key = F.expr("if(event_id < '04', NULL, event_name)")
        sorted_rows = with_json(rows, "event_data", name="data").sortWithinPartitions(
            *self.partition_by, name_sort_key, "slot"
        )
        build_append_writer(sorted_rows, self.partition_by).options(
            **_BLOOM_FILTER_OPTIONS
        ).parquet(folder)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.select(
        *EVENT_COLUMNS, "origin", utc_day("event_time").alias("event_date")
    )


def _collect_event_dates(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct ``event_date`` values. There is at most one per day, so collecting them is safe."""
    return sorted(
        row[0] for row in rows.selectExpr(DATE_PARTITION_EXPR).distinct().collect()
    )


def _get_day_partitions(state: dict) -> list[DayPartition]:
    return [
        DayPartition(*record) for _, record in sorted(state.get("days", {}).items())
    ]


def _update_day_partitions(
    state: dict,
    days: Iterable[DayPartition],
    combine: Callable[
        [DayPartition, DayPartition], DayPartition
    ] = lambda old, new: new,
) -> None:
    records = state.setdefault("days", {})
    for day in days:
        records[day.date] = (
            combine(DayPartition(*records[day.date]), day)
            if day.date in records
            else day
        )


def _new_revision() -> str:
    return f"r{uuid.uuid4().hex[:16]}"


def _revision_by_date(revisions: dict[str, str]) -> Column:
    revision_map_sql = f"from_json('{json.dumps(revisions)}', 'map<string, string>')"
    return F.expr(
        f"coalesce(try_element_at({revision_map_sql}, {DATE_PARTITION_EXPR}), '{FIRST_REVISION}')"
    )
