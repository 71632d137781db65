"""A Bloom filter stored as a table, so it can be built and probed in parallel at any size.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key hashes to one row of four 64-bit words and
sets two bits in each. Building is an aggregation and probing is a join, so no single machine has to hold the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each row takes 40 bytes, giving 2.5 bytes per key and a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16
_WORDS = range(4)


def _block_sql(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({key}), {num_blocks}L) AS block"


def _mask_sql(word: int) -> str:
    bits = (
        f"shiftleft(1L, cast(shiftright(_bits, {6 * (2 * word + bit)}) & 63 AS int))"
        for bit in (0, 1)
    )
    return f"({' | '.join(bits)})"


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the column ``key``, sized by the row count."""
    num_blocks = max(1, -(-df.count() // KEYS_PER_BLOCK))
    hashed = df.selectExpr(_block_sql(key, num_blocks), f"xxhash64(1, {key}) AS _bits")
    words = [F.expr(f"bit_or({_mask_sql(word)}) AS word_{word}") for word in _WORDS]
    return hashed.groupBy("block").agg(*words, F.expr(f"{num_blocks}L AS blocks"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag ``output_col``: true for every key in the filter, and false for nearly all others."""
    size_row = bloom.select("blocks").first()
    hashed = df.selectExpr(
        "*",
        _block_sql(key, size_row.blocks if size_row else 1),
        f"xxhash64(1, {key}) AS _bits",
    )
    all_bits_set = " AND ".join(
        f"(word_{word} & {_mask_sql(word)}) = {_mask_sql(word)}" for word in _WORDS
    )
    return hashed.join(bloom, "block", "left").select(
        *df.columns, F.expr(f"coalesce({all_bits_set}, false) AS {output_col}")
    )
