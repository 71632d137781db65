"""Migration of events from a legacy indexer's store, whose six-column schema has no program id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.catalog.registry import Catalog
from slotmill.functions.times import parse_rfc3339
from slotmill.indexing.listings import filter_by_programs
from slotmill.operators.joins import skew_join
from slotmill.sinks.store import EventStore
from slotmill.sources.schemas import EVENT_COLUMNS


def adopt(
    store: EventStore, source: DataFrame, catalog: Catalog, listings: DataFrame
) -> int:
    """Insert new ``(id, slot, signature, event_name, data, timestamp)`` rows into the store and return their count.

    Ids may be binary or hex, and times may be timestamps or RFC 3339 strings; any other string raises an error and
    nothing is inserted. A row is assigned to the only program that defines its event name or, if several do, to the
    only candidate that lists its signature. Listings are ignored for live rows, which were matched without them.
    Unresolved rows get a null ``program_id``.
    """
    column_types = dict(source.dtypes)
    invalid_time_error = F.raise_error(
        F.expr("concat_ws(': ', 'Not an RFC 3339 time', timestamp)")
    )
    event_time = (
        F.coalesce(parse_rfc3339("timestamp"), invalid_time_error)
        if column_types["timestamp"] == "string"
        else F.col("timestamp")
    )
    events = source.select(
        F.expr("lower(hex(id))" if column_types["id"] == "binary" else "id").alias(
            "event_id"
        ),
        F.col("slot").cast("bigint"),
        "signature",
        "event_name",
        F.col("data").alias("event_data"),
        event_time.alias("event_time"),
    )
    by_signature = filter_by_programs(listings, catalog.program_ids).groupBy(
        "signature"
    )
    listing_programs = by_signature.agg(F.expr("collect_set(program_id) AS listers"))
    listed_candidates_sql = "array_intersect(possible_programs, listers)"
    program_id_sql = f"""CASE WHEN size(possible_programs) = 1 THEN possible_programs[0]
                       WHEN slot != 0 AND size({listed_candidates_sql}) = 1 THEN {listed_candidates_sql}[0] END"""
    enriched_events = skew_join(
        _with_possible_programs(events, catalog),
        listing_programs,
        ["signature"],
        "left",
    )
    return store.load(enriched_events.withColumn("program_id", F.expr(program_id_sql)))


def build_adoption_report(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return migrated rows with their ``possible_programs`` and the ``outcome`` of resolving their program."""
    outcome_sql = """CASE WHEN size(possible_programs) = 0 THEN 'unknown' WHEN size(possible_programs) = 1 THEN 'by_name'
                      WHEN program_id IS NULL THEN 'ambiguous' ELSE 'by_listing' END AS outcome"""
    return _with_possible_programs(events, catalog).selectExpr(
        *EVENT_COLUMNS, outcome_sql, "possible_programs"
    )


def _with_possible_programs(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``possible_programs``, the programs that define each event name.

    The join key is the full name, since a prefix may contain underscores. The broadcast lookup has at most one row
    per definition.
    """
    by_event_name = catalog.frame(events.sparkSession, broadcast=False).groupBy(
        "event_name"
    )
    program_lookup = F.broadcast(
        by_event_name.agg(
            F.expr("sort_array(collect_set(program_id)) AS possible_programs")
        )
    )
    joined = events.join(program_lookup, "event_name", "left")
    return joined.withColumn(
        "possible_programs", F.expr("coalesce(possible_programs, array())")
    )
