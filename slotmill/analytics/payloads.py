"""Search and profile the JSON in ``event_data``. A ``path`` is a dotted field path, such as ``terms.principal``.

Events that already have the VARIANT column ``data``, e.g. from ``EventStore.read(parsed=True)``, are not reparsed, and
the scan reads only the requested fields.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.containment import text_contains, variant_contains
from slotmill.functions.fallbacks import with_fallback_parts
from slotmill.functions.json_trees import member_counts, number_text, find_value_paths
from slotmill.functions.json_values import (
    as_string,
    has_parsed_payload,
    json_shape,
    member_sql,
    scalar_kind_sql,
    with_json,
)
from slotmill.functions.sql_text import identifier, literal
from slotmill.operators.evaluation import with_struct_fields


def _with_parsed_payload(events: DataFrame) -> tuple[DataFrame, str]:
    """Return the events with a VARIANT payload column, and that column's name."""
    if has_parsed_payload(events):
        return events, "data"
    return with_json(events, "event_data", name="_doc"), "_doc"


def _prefilter_by_value(events: DataFrame, value: str) -> DataFrame:
    """Drop rows before parsing if their JSON contains neither the value nor an escape sequence that could encode it."""
    return events.filter(
        rf"contains(event_data, {literal(value)}) OR contains(event_data, '\\')"
    )


def with_field_text(events: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add a string or integer JSON field as a text column, like SQL's ``->>``. Other types yield null.

    Text is compared bytewise, so ``'999'`` is greater than ``'1000'``.
    """
    parsed, payload_col = _with_parsed_payload(events)
    value_sql = member_sql(payload_col, *path.split("."))
    type_sql = scalar_kind_sql(value_sql)
    # VARIANT cannot distinguish very large integers from fractional numbers, and Parquet may have stored 7.0 as 7.
    # In these rare cases, read the numeric literal from the raw JSON.
    is_ambiguous = f"({type_sql} RLIKE '^(DECIMAL|DOUBLE)' OR contains(event_data, '.0') AND {type_sql} = 'BIGINT')"
    text = F.expr(
        f"if({type_sql} IN ('STRING', 'BIGINT') AND NOT {is_ambiguous}, cast({value_sql} AS string), NULL)"
    )
    raw_number = number_text(
        F.expr(f"if({is_ambiguous}, event_data, NULL)"), *path.split(".")
    )
    digits = F.get(F.regexp_extract_all(raw_number, F.lit(r"^-?\d++\z"), 0), 0)
    return parsed.withColumn(
        output_col, F.explode(F.array(F.coalesce(text, digits)))
    ).drop("_doc")


def with_field_number(events: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add a JSON field as an exact decimal if it consists of 1 to 20 digits, quoted or unquoted; otherwise null."""
    digits_sql = rf"regexp_extract({identifier(output_col)}, r'^[0-9]{{1,20}}\z', 0)"
    return with_field_text(events, path, output_col).withColumn(
        output_col, F.expr(f"try_cast({digits_sql} AS decimal(20,0))")
    )


def where_field_equals(events: DataFrame, path: str, value: str) -> DataFrame:
    """Return events whose field at ``path`` equals the given string."""
    parsed, payload_col = _with_parsed_payload(
        events if has_parsed_payload(events) else _prefilter_by_value(events, value)
    )
    return parsed.filter(
        as_string(member_sql(payload_col, *path.split("."))) == value
    ).drop("_doc")


def where_contains(events: DataFrame, pattern: dict | str) -> DataFrame:
    """Return events whose payload contains a JSON object, as defined in :mod:`slotmill.functions.containment`.

    Matching uses the parsed payload and falls back to raw JSON only if inconclusive, e.g. when a number exceeds
    VARIANT precision.
    """
    pattern = pattern if isinstance(pattern, str) else json.dumps(pattern)
    parsed, payload_col = _with_parsed_payload(events)
    possible_match, definite_match = variant_contains(payload_col, pattern)
    candidates = parsed.filter(f"{possible_match} OR {payload_col} IS NULL")
    text_match = text_contains(
        F.expr(f"if({definite_match}, NULL, event_data)"), pattern
    )
    return candidates.filter(F.expr(definite_match) | text_match).drop("_doc")


def find_events_with_value(events: DataFrame, value: str) -> DataFrame:
    """Return events whose payload contains the string value at any depth, with the matching ``paths``."""
    candidates = with_struct_fields(
        _prefilter_by_value(events, value),
        F.struct(find_value_paths("event_data", value).alias("paths")),
    )
    return candidates.filter("size(paths) > 0")


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile decoded payloads per event name: observed fields, their JSON types, and first and last seen times.

    Payloads have few distinct structures, so events are aggregated by structure first and each one is traversed once.
    """
    shapes = events.groupBy(
        "event_name", json_shape("event_data").alias("event_data")
    ).agg(
        F.expr("count(*) AS events"),
        F.expr("min(event_time) AS first_time"),
        F.expr("max(event_time) AS last_time"),
    )
    decoded = with_fallback_parts(shapes).filter("fallback_hex IS NULL")
    fields = decoded.select(
        "event_name",
        "events",
        "first_time",
        "last_time",
        F.inline(member_counts("event_data")),
    )
    return fields.groupBy("event_name", "field_path", "json_kind").agg(
        F.expr("sum(value_count * events) AS value_count"),
        F.expr("sum(events) AS events"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    )
