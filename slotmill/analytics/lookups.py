"""Event lookups on non-payload columns. All filters are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.sql_text import is_in_sql
from slotmill.functions.times import timestamp_literal_sql, utc_day

# Up to this many signatures are inlined in an IN predicate so the scan can use Bloom filters. Larger sets are joined.
MAX_LISTED_SIGNATURES = 1000


def by_slot_range(events: DataFrame, first_slot: int, last_slot: int) -> DataFrame:
    """Return events in an inclusive slot range, oldest first."""
    return events.filter(F.col("slot").between(first_slot, last_slot)).orderBy(
        "slot", "event_id"
    )


def by_name(events: DataFrame, event_name: str) -> DataFrame:
    """Return events with the given prefixed name, latest slot first. Also sorting by ID avoids skew on slot 0."""
    return events.filter(F.col("event_name") == event_name).orderBy(
        F.desc("slot"), "event_id"
    )


def get_latest_program_events(
    events: DataFrame, program_id: str, limit: int = 10
) -> DataFrame:
    """Return a program's latest events by slot."""
    return (
        events.filter(F.col("program_id") == program_id)
        .orderBy(F.desc("slot"), "event_id")
        .limit(limit)
    )


def by_time_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events in ``[start, end)``, pruning date partitions when reading from an event store."""
    if "event_date" in events.columns:
        events = events.filter(
            F.col("event_date").between(
                utc_day(timestamp_literal_sql(start)),
                utc_day(timestamp_literal_sql(end)),
            )
        )
    return events.filter(
        f"event_time >= {timestamp_literal_sql(start)} AND event_time < {timestamp_literal_sql(end)}"
    )


def most_recent(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent events by event time, latest first."""
    return events.orderBy(F.desc("event_time"), "event_id").limit(limit)


def by_signatures(
    events: DataFrame, signatures: Collection[str] | DataFrame
) -> DataFrame:
    """Return events for the given signatures, passed as strings or as a DataFrame with a ``signature`` column."""
    if isinstance(signatures, DataFrame):
        lookup_keys = signatures.select("signature").dropna().distinct()
        if (
            len(collected_rows := lookup_keys.take(MAX_LISTED_SIGNATURES + 1))
            > MAX_LISTED_SIGNATURES
        ):
            return events.join(lookup_keys, "signature", "left_semi").select(
                *events.columns
            )
        signatures = [row.signature for row in collected_rows]
    return events.filter(is_in_sql("signature", signatures))


def has_signature(events: DataFrame, signature: str) -> bool:
    """Return whether any stored event has the given transaction signature."""
    return not by_signatures(events, [signature]).select("signature").isEmpty()


def count_stored_events(signatures: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``is_stored`` and ``event_count`` for each distinct requested signature."""
    combined = signatures.selectExpr("signature", "true AS asked").union(
        events.selectExpr("signature", "false")
    )
    counts = combined.groupBy("signature").agg(
        F.expr("max(asked) AS asked"), F.expr("count_if(NOT asked) AS event_count")
    )
    return counts.filter("asked").selectExpr(
        "signature", "event_count > 0 AS is_stored", "event_count"
    )
