"""JSON containment checks.

An object contains a pattern object if it has every key in the pattern and each value contains the corresponding pattern
value. An array contains a pattern array if every pattern element is contained in one of its elements, in any order.
Scalars must be equal and of the same type: numbers are compared by value, ``"0"`` does not match ``0``, and a missing
key does not match null.
"""

from __future__ import annotations

import re
import sys
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotmill.functions.json_trees import RawJson, map_non_null, make_strict_parser
from slotmill.functions.json_values import (
    as_string_sql,
    is_object_sql,
    member_sql,
    scalar_kind_sql,
)
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.functions.sql_text import literal

pickle_module_by_value(__name__)

# Maximum pattern depth and members per container compiled to SQL. Anything beyond these limits is checked against
# the JSON text of the rows that pass the SQL filter.
_LEVELS, _MEMBERS = 8, 32


class MatchConditions(NamedTuple):
    """SQL predicates for a possible match and a definite match on a VARIANT.

    They differ only where the VARIANT comparison is inexact, such as for a high-precision number.
    """

    possibly: str
    certainly: str


def variant_contains(variant: str, pattern: str) -> MatchConditions:
    """Build predicates that check whether the SQL expression ``variant`` contains ``pattern``, a JSON object string."""
    if not isinstance(parsed := make_strict_parser(RawJson)(pattern), dict):
        raise ValueError("A pattern must be a JSON object.")
    return MatchConditions(
        *(
            f"({condition}) IS TRUE"
            for condition in _build_conditions(variant, (), parsed, 0)
        )
    )


def text_contains(text: Column | str, pattern: str) -> Column:
    """Return whether JSON text contains ``pattern``. The check is exact for any depth and length."""

    def match_batch(batch: pa.Array) -> pa.Array:
        parse = make_strict_parser(RawJson)

        def contains_pattern(document: str) -> bool:
            sys.setrecursionlimit(max(sys.getrecursionlimit(), len(pattern) + 1000))
            try:
                return _contains(parse(document), parsed_pattern)
            except ValueError:
                return False

        parsed_pattern = parse(pattern)
        return map_non_null(contains_pattern, batch, pa.bool_())

    return F.arrow_udf(match_batch, "boolean")(text)


def _build_conditions(
    root: str, path: tuple[str, ...], pattern: object, depth: int
) -> MatchConditions:
    value = member_sql(root, *path)
    match pattern:
        case dict() | list() if depth == _LEVELS:
            return MatchConditions("true", "false")
        case dict():
            conditions = [
                (
                    _build_conditions(root, (*path, key), subpattern, depth + 1)
                    if _is_variant_representable(key)
                    else MatchConditions("true", "false")
                )
                for key, subpattern in pattern.items()
            ]
            return _combine_with_and(conditions, is_object_sql(value))
        case list():
            items = f"try_variant_get({value}, '$', 'array<variant>')"
            item = f"item{depth}"
            per_item = [
                _build_conditions(item, (), subpattern, depth + 1)
                for subpattern in pattern
            ]
            conditions = [
                MatchConditions(*(f"exists({items}, {item} -> {sql})" for sql in pair))
                for pair in per_item
            ]
            return _combine_with_and(conditions, f"{items} IS NOT NULL")
        case str():
            is_equal = f"{as_string_sql(value)} = {literal(pattern.encode(errors='replace').decode())}"
            return MatchConditions(
                is_equal, is_equal if _is_variant_representable(pattern) else "false"
            )
        case RawJson(text):
            type_name = scalar_kind_sql(value)
            is_close = f"try_cast({value} AS double) = double('{text}') AND {type_name} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
            return MatchConditions(
                is_close, f"{type_name} != 'DOUBLE' AND to_json({value}) = '{text}'"
            )
        case bool():
            return MatchConditions(
                *[f"to_json({value}) = '{str(pattern).lower()}'"] * 2
            )
    return MatchConditions(*[f"is_variant_null({value})"] * 2)


def _combine_with_and(
    conditions: list[MatchConditions], default: str
) -> MatchConditions:
    if len(conditions) > _MEMBERS:
        conditions = [*conditions[:_MEMBERS], MatchConditions("true", "false")]
    return (
        MatchConditions(*map(" AND ".join, zip(*conditions)))
        if conditions
        else MatchConditions(default, default)
    )


def _is_variant_representable(text: str) -> bool:
    """Return whether a string is unambiguous in a VARIANT, which replaces JSON's lone surrogates with ``?``."""
    return not re.search("[?\ud800-\udfff]", text)


def _contains(value: object, pattern: object) -> bool:
    """Return whether a parsed JSON value contains ``pattern``.

    Uses explicit loops because recursion through ``all`` or ``any`` would be limited by the C stack.
    """
    if type(value) is not type(pattern):
        return False
    if isinstance(pattern, dict):
        for key, subpattern in pattern.items():
            if key not in value or not _contains(value[key], subpattern):
                return False
        return True
    if isinstance(pattern, list):
        for subpattern in pattern:
            for item in value:
                if _contains(item, subpattern):
                    break
            else:
                return False
        return True
    try:
        return (
            value == pattern
            or isinstance(pattern, RawJson)
            and Decimal(value.text) == Decimal(pattern.text)
        )
    except InvalidOperation:
        return False
