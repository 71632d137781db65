"""Select the top N rows per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit that also runs before the shuffle, so each task sends one row per key
    however many duplicates it holds. Unlike ``min_by`` over a struct, unused columns are still pruned.
    """
    return (
        _with_row_number(df, keys, order_by, "_place")
        .filter("_place = 1")
        .drop("_place")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | str,
    id_col: str,
    place: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in the column ``place``.

    ``limit`` is a number, or a column that is constant within a group. Spark applies small constant limits
    before the shuffle. Any other limit is first applied to buckets of each group, salted by ``id_col``, a
    column that uniquely identifies the group's rows.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if isinstance(limit, str) or limit > threshold:
        salted = df.withColumn("_salt", F.expr(f"pmod(xxhash64({id_col}), {SALTS})"))
        df = (
            _with_row_number(salted, [*keys, "_salt"], order_by, place)
            .filter(f"{place} <= {limit}")
            .drop("_salt", place)
        )
    return _with_row_number(df, keys, order_by, place).filter(f"{place} <= {limit}")


def _with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
