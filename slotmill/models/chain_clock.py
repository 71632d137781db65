"""Estimate slots from timestamps with a piecewise linear model fitted to backfilled events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.operators.evaluation import materialize
from slotmill.operators.ordered import fill_forward, number_rows, with_neighbour

NOMINAL_SLOT_MICROS = 400_000
# About 27 minutes of slots; the slot rate barely drifts over that interval.
SLOTS_PER_KNOT = 4096
STRETCHES_PER_KNOT = 32
# Rolling median radius: up to this many consecutive knots can have bad timestamps without distorting the fit.
NEIGHBOURS = 3


@dataclass(frozen=True)
class ChainClock:
    """A monotonic piecewise linear mapping from time to slot.

    Each row of ``pieces`` is a segment between a ``low`` and a ``high`` knot, each with epoch ``micros`` and a
    ``slot``. The resolution does not depend on the length of the history.
    """

    pieces: DataFrame

    @classmethod
    def fit(cls, events: DataFrame, slots_per_knot: int = SLOTS_PER_KNOT) -> ChainClock:
        """Fit the model to all events with a positive slot.

        Events with a missing block time have a later timestamp, so each small bucket of slots is represented by its
        row with the lowest lateness (offset from the nominal slot time). The bucket with the median lateness in each
        range becomes a knot, and the knots' lateness is smoothed with a rolling median. The fit is extrapolated to the
        first and last observed slots. Finally, times and slots are sorted independently and paired by rank, which
        guarantees monotonicity despite any remaining outliers.
        """
        with temporary_folder(events.sparkSession, "clock") as temp_dir:
            ranges = materialize(
                _compute_range_medians(events, slots_per_knot), temp_dir
            )
            knots = materialize(
                _smooth_knots(number_rows(ranges, [], ["slot"], temp_dir)), temp_dir
            )
            slots, times = (
                number_rows(knots.select(name), [], [name], temp_dir)
                for name in ("slot", "micros")
            )
            monotonic_knots = slots.join(times, "position").selectExpr(
                "position", "struct(micros, slot) AS low"
            )
            segments = with_neighbour(monotonic_knots, [], "position", "low", 1, "high")
            return cls(
                materialize(
                    segments.selectExpr(
                        "position", "low", "coalesce(high, low) AS high"
                    )
                )
            )

    def with_estimates(self, events: DataFrame) -> DataFrame:
        """Add ``estimated_slot``, interpolated between knots and clamped outside them, or 0 if the model is empty."""
        segments = self.pieces.selectExpr(
            "if(position = 1, NULL, low.micros) micros",
            "false asks",
            "position tie",
            "struct(low, high) piece",
        )
        lookups = events.selectExpr(
            "unix_micros(event_time) micros",
            "true asks",
            "xxhash64(*) tie",
            "struct(*) event",
        )
        combined = segments.unionByName(lookups, allowMissingColumns=True)
        matched = (
            fill_forward(combined, [], ["micros", "asks", "tie"], "piece")
            .filter("asks")
            .select("*", "piece.*")
        )
        fraction_sql = (
            "greatest(0D, try_divide(micros - low.micros, high.micros - low.micros))"
        )
        estimate_sql = f"least(high.slot, low.slot + floor({fraction_sql} * (high.slot - low.slot)))"
        return matched.selectExpr(
            "event.*", f"coalesce({estimate_sql}, 0) AS estimated_slot"
        )


def _compute_range_medians(events: DataFrame, slots_per_knot: int) -> DataFrame:
    """Return each slot range's median ``lateness``, the corresponding ``slot``, and its first and last slots."""
    points = events.filter("slot > 0").selectExpr(
        "slot", f"unix_micros(event_time) - slot * {NOMINAL_SLOT_MICROS}D AS lateness"
    )
    buckets = points.groupBy(
        F.expr(f"slot div {max(1, slots_per_knot // STRETCHES_PER_KNOT)} AS stretch")
    )
    bucket_minima = buckets.agg(F.expr("min(struct(lateness, slot)) AS point"))
    ranges = bucket_minima.groupBy(
        F.expr(f"stretch div {STRETCHES_PER_KNOT} AS place")
    ).agg(
        F.expr("sort_array(collect_list(point))[(count(*) - 1) div 2] AS knot"),
        F.expr("min(point.slot) AS first_slot"),
        F.expr("max(point.slot) AS last_slot"),
    )
    return ranges.select("knot.*", "first_slot", "last_slot")


def _smooth_knots(ranges: DataFrame) -> DataFrame:
    """Return ``(slot, micros)`` knots smoothed by a rolling median. The window shrinks at the ends to stay centred."""
    centres = (
        f"explode(sequence(position - {NEIGHBOURS}, position + {NEIGHBOURS})) AS centre"
    )
    windows = ranges.selectExpr("*", centres).filter(
        "abs(position - centre) <= least(centre - 1, group_size - centre)"
    )
    slots = "array(slot, if(position = 1, first_slot, slot), if(position = group_size, last_slot, slot))"
    knots = windows.groupBy("centre").agg(
        F.expr("median(lateness) AS lateness"),
        F.expr(f"max(if(position = centre, {slots}, NULL)) AS slots"),
    )
    micros = f"bigint(greatest(-pow(2, 61), least(pow(2, 61), lateness + slot * {NOMINAL_SLOT_MICROS}D))) AS micros"
    return knots.selectExpr(
        "lateness", "explode(array_distinct(slots)) slot"
    ).selectExpr("slot", micros)
