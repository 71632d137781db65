"""Strict, typed access to JSON text in the JVM, using Spark's VARIANT type.

``from_json`` coerces numbers to strings and ignores trailing text after the first value. These functions require a
document to be exactly one JSON value, and return a field only if it has the expected JSON type.
"""

from __future__ import annotations

import re
import string
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_trees import canonical_json
from slotmill.functions.sql_text import identifier, literal
from slotmill.functions.variants import MAX_VARIANT_DEPTH, parse_exact_variant

# JSON token patterns. Letters and digits are listed first because Java matches such a character class fastest.
_STRING_PATTERN = rf'"(?:[{string.ascii_letters}{string.digits} _]++|[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_VALUE_PATTERN = rf'\G((?:[\[\]{{}}:, \t\r\naeflnrstu]++|(?<!:){_STRING_PATTERN}\s*+:)*+)(?:(?=(")){_STRING_PATTERN}|{_NUMBER_PATTERN})'

# Input that VARIANT may not serialize in canonical form: escapes, keys beyond U+FFFF, fractions and long integers.
_EDGE_CASE_PATTERN = (
    r"[\\\x{10000}-\x{10FFFF}]|[:,\[]\s*+-?(?:\d{19}|\d++[.eE])[\d.eE+-]*+\s*+[,\]}]"
)


def with_json(
    rows: DataFrame,
    text: str,
    shape: str = "variant",
    name: str = "doc",
    only_if: str = "true",
) -> DataFrame:
    """Parse the JSON column ``text`` once, cast it to the schema ``shape`` and add it as the column ``name``.

    Fields that do not match ``shape`` are null, and the whole result is null unless the text is exactly one JSON
    value. Leaves of type ``variant`` keep their JSON type for :func:`as_string` and :func:`as_long`. Rows that fail
    the SQL predicate ``only_if`` are not parsed. For duplicate keys, the last value is used.

    Spark's parser is tried first. Only text that it rejects falls back to :func:`parse_exact_variant`, which has no
    limits on depth or length.
    """
    # The parser ignores trailing text. To detect it, wrap the text in an array followed by its hash as a sentinel.
    sentinel = f"xxhash64({text})"
    wrapped = f"if({only_if}, try_parse_json(concat('[', {text}, ',', string({sentinel}), ']')), NULL)"
    is_valid = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    native_value = (
        f"if({is_valid}, try_variant_get(_sealed, '$[0]', {literal(shape)}), NULL)"
    )
    rejected_text = f"if({is_valid}, NULL, if({only_if}, {text}, NULL))"
    value = F.coalesce(
        F.expr(native_value),
        F.try_variant_get(parse_exact_variant(F.expr(rejected_text)), "$", shape),
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        rows.withColumn("_sealed", F.expr(wrapped))
        .withColumn(name, F.explode(F.array(value)))
        .drop("_sealed")
    )


def has_parsed_payload(events: DataFrame) -> bool:
    """Return whether ``events`` has the VARIANT column ``data``, as returned by ``EventStore.read(parsed=True)``."""
    return ("data", "variant") in events.dtypes


def with_payload(events: DataFrame, shape: str) -> DataFrame:
    """Add the payload as ``doc``, applying :func:`with_json` to ``event_data`` unless it is already parsed.

    For a parsed payload, the scan reads only the fields in ``shape``. Parquet preserves a number's value but may
    store 7 as 7.0 or vice versa, so parse the JSON text when using :func:`as_long`.
    """
    if has_parsed_payload(events):
        return events.withColumn("doc", F.try_variant_get("data", "$", shape))
    return with_json(events, "event_data", shape)


def member_sql(value: str, *keys: str) -> str:
    """Build SQL that extracts the variant nested under ``keys``, which may contain any characters.

    Simple keys are joined into a path that can be pushed down to the scan.
    """
    for is_simple, group in groupby(
        keys, lambda key: bool(re.fullmatch(r"\w+", key, re.ASCII))
    ):
        if is_simple:
            value = f"try_variant_get({value}, '$.{'.'.join(group)}')"
        else:
            for key in map(identifier, group):
                value = f"try_variant_get({value}, '$', {literal(f'struct<{key}: variant>')})"
                value = f"cast({value} AS struct<member: variant>).member"
    return value


def scalar_kind_sql(value: str) -> str:
    """Build SQL for the type name of a scalar variant, such as ``BIGINT``; null for an object or array.

    Never call ``schema_of_variant`` on objects or arrays: deep nesting overflows the stack and kills the executor.
    """
    return f"if({is_object_sql(value)} OR {is_list_sql(value)}, NULL, schema_of_variant({value}))"


def as_string_sql(value: str) -> str:
    """Build the SQL form of :func:`as_string`, for use in lambdas. Only JSON strings can be cast to binary."""
    return f"string(try_variant_get({value}, '$', 'binary'))"


def as_long_sql(value: str) -> str:
    """Build the SQL form of :func:`as_long`."""
    return f"if({scalar_kind_sql(value)} = 'BIGINT', cast({value} AS bigint), NULL)"


def is_non_null_sql(value: str) -> str:
    """Build SQL that checks whether a variant field is present and is not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def as_string(value: str) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.expr(as_string_sql(value))


def as_long(value: str) -> Column:
    """Return a variant as a long if it is a JSON integer of at most 64 bits, otherwise null."""
    return F.expr(as_long_sql(value))


def as_amount(value: str, digits: int = 20) -> Column:
    """Cast a variant holding a JSON string of 1 to ``digits`` digits to a decimal wide enough to sum; otherwise null.

    Integers wider than 32 bits are stored as strings because many JSON readers would lose precision.
    """
    text = rf"regexp_extract({as_string_sql(value)}, r'^[0-9]{{1,{digits}}}\z', 0)"
    return F.expr(f"try_cast({text} AS decimal(38,0))")


def is_object_sql(value: str) -> str:
    """Build SQL that checks whether a variant is a JSON object. An empty struct type matches objects only."""
    return f"(try_variant_get({value}, '$', 'struct<>') IS NOT NULL)"


def is_list_sql(value: str) -> str:
    """Build SQL that checks whether a variant is a JSON array."""
    return f"(try_variant_get({value}, '$', 'array<variant>') IS NOT NULL)"


def canonicalize_variant(value: str, text: str, *path: str) -> Column:
    """Return the :func:`canonical_json` of the variant ``value``, parsed from ``path`` in the column ``text``.

    The variant is serialized in the JVM. Only edge cases are reparsed in Python.
    """
    bracket_count = (
        f"octet_length({text}) - octet_length(replace(replace({text}, '['), '{{'))"
    )
    may_exceed_depth = f"octet_length({text}) > {MAX_VARIANT_DEPTH} AND {bracket_count} > {MAX_VARIANT_DEPTH}"
    is_edge_case = f"{value} IS NOT NULL AND ({text} RLIKE r'{_EDGE_CASE_PATTERN}' OR {may_exceed_depth})"
    return F.coalesce(
        canonical_json(F.expr(f"if({is_edge_case}, {text}, NULL)"), *path),
        F.expr(f"to_json({value})"),
    )


def json_shape(text: Column | str) -> Column:
    """Replace every string value in JSON text with ``"0"`` and every number with ``0``.

    Keys and nesting are preserved. Only well-formed tokens are replaced, so invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, r"$1 $2\0$2 ")


def json_document(
    members: Column, nested_name: str, nested_json: Column | str
) -> Column:
    """Serialize a struct to a JSON object, keeping nulls, and append one field that is already serialized JSON."""
    base_json = F.to_json(members, {"ignoreNullFields": "false"})
    return F.concat(
        F.regexp_replace(base_json, r"\}\z", ""),
        F.lit(f',"{nested_name}":'),
        nested_json,
        F.lit("}"),
    )
