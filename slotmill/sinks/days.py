"""Statistics for a store's daily partitions, used by lookups for partition pruning."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_REVISION = "base"
# Spark's partition value for rows with a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DATE_PARTITION_EXPR = f"coalesce(string(event_date), '{NULL_DATE_PARTITION}')"


class DayPartition(NamedTuple):
    """The current revision and statistics of one daily partition.

    ``slots`` is the min and max non-zero slot, and ``times`` is the min and max event time in epoch microseconds.
    Each is empty if there are no values. Live rows are counted separately, since their slot 0 would widen every range.
    """

    date: str
    revision: str = FIRST_REVISION
    events: int = 0
    live_events: int = 0
    slots: tuple[int, ...] = ()
    times: tuple[int, ...] = ()

    @property
    def folder(self) -> str:
        return f"event_date={self.date}/revision={self.revision}"

    def plus(self, other: DayPartition) -> DayPartition:
        """Return this partition's statistics merged with those of newly appended rows."""
        counts = self.events + other.events, self.live_events + other.live_events
        return DayPartition(
            *self[:2],
            *counts,
            _min_max(*self.slots, *other.slots),
            _min_max(*self.times, *other.times),
        )

    def may_hold_slots(self, start: int, end: int) -> bool:
        return (
            _overlaps(self.slots, start, end)
            or self.live_events > 0
            and start <= 0 <= end
        )

    def may_hold_times(self, start: int, end: int) -> bool:
        return _overlaps(self.times, start, end)


def summarise(events: DataFrame) -> list[DayPartition]:
    """Collect per-partition statistics for newly written rows. The result size is bounded by the number of dates."""
    range_exprs = [
        f"array_compact(array(min({expr}), max({expr})))"
        for expr in ("nullif(slot, 0)", "unix_micros(event_time)")
    ]
    aggregates = map(F.expr, ["count(*)", "count_if(slot = 0)", *range_exprs])
    return [
        DayPartition(*row)
        for row in events.groupBy(F.expr(DATE_PARTITION_EXPR), "revision")
        .agg(*aggregates)
        .collect()
    ]


def latest(days: Iterable[DayPartition], events_needed: int) -> list[DayPartition]:
    """Return just enough of the most recent partitions to cover ``events_needed`` events."""
    selected = []
    for day in sorted(days, key=lambda day: tuple(day.times), reverse=True):
        if events_needed > 0:
            selected.append(day)
            events_needed -= day.events
    return selected


def _min_max(*values: int) -> tuple[int, ...]:
    return (min(values), max(values)) if values else ()


def _overlaps(bounds: tuple[int, ...], start: int, end: int) -> bool:
    return bool(bounds) and bounds[0] <= end and start <= bounds[1]
