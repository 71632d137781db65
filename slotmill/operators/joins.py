"""Join helpers for skewed keys, and for joining a small batch to a very large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.operators.evaluation import estimated_bytes

HOT_KEY_THRESHOLD = 0.02
SALTS = 256
LARGE_TABLE_BYTES = 64 << 20
BROADCAST_BYTES = 64 << 20
# Per-entry overhead of a broadcast hash table, excluding the key itself.
BYTES_PER_ENTRY = 48


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with one row per key.

    Unless Spark will broadcast ``lookup`` anyway, one pass over ``rows`` finds the keys above ``HOT_KEY_THRESHOLD``.
    Their rows are salted, and their lookup rows replicated for each salt. Adaptive execution can split any remaining
    skew, because the salt forces a separate shuffle of ``lookup`` even if it was just aggregated by the same keys.
    """
    spark = rows.sparkSession
    if (
        estimated_bytes(lookup)
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    ):
        return rows.join(lookup, list(keys), how)
    key_hash = f"xxhash64({', '.join(keys)})"
    (hot_hashes,) = (
        rows.selectExpr(f"{key_hash} AS hash")
        .freqItems(["hash"], HOT_KEY_THRESHOLD)
        .collect()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    salted = rows.selectExpr(
        "*", f"if({is_hot}, int(pmod(xxhash64(*), {SALTS})), 0) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {SALTS - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def is_large(table: DataFrame) -> bool:
    """Return whether a table is large enough that avoiding its shuffle is worth an extra pass over a batch."""
    return estimated_bytes(table) > LARGE_TABLE_BYTES


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether ``keys`` fits within ``BROADCAST_BYTES``. It should be cached or cheap to read."""
    key_bytes_sql = " + ".join(
        f"coalesce(octet_length(string({key})), 0)" for key in keys.columns
    )
    return (
        keys.agg(
            F.expr(f"coalesce(sum({key_bytes_sql} + {BYTES_PER_ENTRY}), 0)")
        ).collect()[0][0]
        <= BROADCAST_BYTES
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``batch`` before a join. ``batch`` should be cached or cheap to read.

    If those keys are small enough they are broadcast, so the table is scanned but never shuffled. If they are too
    big, or the table is not large, the table is returned unfiltered.
    """
    if is_large(table) and fits_broadcast(batch_keys := batch.select(*keys)):
        return table.join(F.broadcast(batch_keys), list(keys), "left_semi")
    return table


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing``, which has one row per key.

    The optimizer would push an anti join below any aggregation of ``rows``, where the duplicates of a hot key have
    not been combined yet. An outer join is not pushed down, and reuses that aggregation's partitioning.
    """
    flagged = rows.join(
        existing.selectExpr(*keys, "true AS _known"), list(keys), "left"
    )
    return flagged.filter("_known IS NULL").drop("_known")
