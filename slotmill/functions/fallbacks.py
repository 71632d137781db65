"""Fallback records stored for events whose body fails to decode. They preserve the raw bytes for later repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import as_string_sql, with_json
from slotmill.functions.times import to_rfc3339

# Prefix of every stored decode_error.
ERROR_PREFIX = "Event decoding error: "
_FALLBACK_PREFILTER = (
    r"contains(event_data, 'decode_error') OR contains(event_data, r'\u00')"
)


def build_fallback_json(timestamp: str) -> Column:
    """Build fallback JSON from the columns ``body``, ``fault_message``, ``definition_name`` and ``field_count``."""
    fields = F.struct(
        F.expr(f"concat('{ERROR_PREFIX}', fault_message) AS decode_error"),
        F.expr("definition_name AS event_name"),
        "field_count",
        F.expr("hex(body) AS hex"),
        F.expr("length(body) AS length"),
        to_rfc3339(timestamp).alias("timestamp"),
    )
    return F.to_json(fields)


def with_fallback_parts(events: DataFrame) -> DataFrame:
    """Add ``fallback_hex``, ``fallback_error`` and ``fallback_name``, all null unless the row is a fallback.

    A row is a fallback if its ``event_data`` has the string fields ``hex`` and ``decode_error``. Only text that could
    contain the ``decode_error`` key, literally or with Unicode escapes, is parsed.
    """
    parsed_df = with_json(
        events,
        "event_data",
        "struct<hex: variant, decode_error: variant, event_name: variant>",
        name="_parts",
        only_if=_FALLBACK_PREFILTER,
    )
    body, error, name = (
        as_string_sql(f"_parts.{key}") for key in ("hex", "decode_error", "event_name")
    )
    is_fallback = f"{body} IS NOT NULL AND {error} IS NOT NULL"
    return parsed_df.selectExpr(
        "* EXCEPT (_parts)",
        f"if({is_fallback}, {body}, NULL) AS fallback_hex",
        f"if({is_fallback}, {error}, NULL) AS fallback_error",
        f"if({is_fallback}, {name}, NULL) AS fallback_name",
    )


def filter_fallbacks(events: DataFrame) -> DataFrame:
    """Return only the fallback rows, with the columns added by :func:`with_fallback_parts`.

    A prefilter drops most other rows before JSON parsing.
    """
    return with_fallback_parts(events.filter(_FALLBACK_PREFILTER)).filter(
        "fallback_hex IS NOT NULL"
    )


def split_fallbacks(events: DataFrame) -> DataFrame:
    """Set ``event_data`` to null for fallback rows and expose their body in ``fallback_hex``."""
    parsed_df = with_fallback_parts(events).drop("fallback_error", "fallback_name")
    return parsed_df.withColumn(
        "event_data", F.expr("if(fallback_hex IS NULL, event_data, NULL)")
    )
