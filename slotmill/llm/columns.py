"""Column helpers that support arbitrary column names."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def utf8_column(name: str) -> Column:
    """Return :func:`text_column` as UTF-8 bytes. Unlike a string, these can be passed to Python even if malformed."""
    return text_column(name).cast("binary")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal column from nested lists and dictionaries of any size."""
    return F.from_json(F.lit(json.dumps(value)), schema)
