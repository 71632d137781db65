"""Size-bounded sharding with extendible hashing.

A bucket holds the rows whose key hashes start with its prefix. All rows start in one bucket with the empty prefix,
and a bucket over the byte limit splits on the next bit without affecting other buckets. A row's shard can therefore
be looked up from its key alone, and when a corpus grows only the shards that overflow change.

Rows with the same key cannot be split by hash. If they alone exceed the limit, their bucket is divided into overflow
pages, each a separate shard. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.llm.columns import named
from slotmill.operators.evaluation import materialize, save_with_metrics
from slotmill.operators.ordered import running_sum

HASH_BITS = 63
# Number of split levels resolved in one pass over the hashes.
BITS_PER_PASS = 12
BROADCAST_BUCKETS = 500_000


def build_directory(
    rows: DataFrame, key: str, size: Column, max_bytes: int
) -> DataFrame:
    """Return one row per non-empty bucket, with ``depth``, ``prefix``, ``n_rows``, ``n_bytes`` and ``page_bytes``.

    ``prefix`` is the first ``depth`` bits of the bucket's key hashes. ``page_bytes`` is null for a single-shard bucket.
    Otherwise it is the size of the byte range in which an overflow page's rows start, chosen so that the ``largest``
    row of up to half the limit still fits on the page. ``size`` is a row's size in bytes; null and negative values
    are treated as zero.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    entries = rows.select(_hash_key(key).alias("low"), _size_in_bytes(size))
    largest_expr = f"if(n_bytes > {max_bytes // 2}, 1, greatest(n_bytes, 1)) AS largest"
    entries = entries.selectExpr("*", "low AS high", largest_expr, "1L AS n_rows")
    with temporary_folder(rows.sparkSession, "sharding") as temp_folder:
        pending = materialize(
            _aggregate_bucket_stats(entries, F.col("low").alias("hash")), temp_folder
        )
        leaf_buckets = []
        for first in range(0, HASH_BITS + 1, BITS_PER_PASS):
            last = min(first + BITS_PER_PASS - 1, HASH_BITS)
            needs_next_pass = f"splits AND depth = {last}"
            buckets, metrics = save_with_metrics(
                lambda df: materialize(df, temp_folder),
                _expand_buckets(pending, first, last, max_bytes),
                open=f"count_if({needs_next_pass})",
            )
            leaf_buckets.append(buckets.filter("NOT splits"))
            if not metrics["open"]:
                break
            oversized = buckets.filter(needs_next_pass).select("prefix")
            matches_prefix = _hash_prefix(F.col("hash"), F.lit(last)) == F.col("prefix")
            pending = materialize(
                pending.join(oversized, matches_prefix, "left_semi"), temp_folder
            )
        page_bytes_expr = f"if(n_bytes > {max_bytes} AND n_rows > 1, {max_bytes} + 1 - largest, NULL) AS page_bytes"
        output_columns = (
            "depth",
            "prefix",
            "n_rows",
            "n_bytes",
            "largest",
            page_bytes_expr,
        )
        return materialize(
            reduce(DataFrame.union, leaf_buckets).selectExpr(*output_columns)
        )


def assign_shards(
    rows: DataFrame, key: str, size: Column, directory: DataFrame
) -> DataFrame:
    """Add or replace the ``shard`` column on the rows that ``directory`` was built from.

    A shard name is ``b`` followed by its prefix bits, such as ``b0110``; overflow pages append a page number, as in
    ``b0110-3``. Only a single-row shard can exceed the limit. Null is treated like any other key, duplicate rows
    are preserved, and an empty table has no shards.
    """
    stats = directory.selectExpr(
        "count(*) AS size", "min(depth) AS depth", "count(page_bytes) AS paged"
    ).first()
    # The equi-join key is the slot: the prefix truncated to the minimum depth. Few deeper buckets share each slot.
    slot_bits = F.lit(stats.depth or 0)
    slots = directory.drop("n_bytes").withColumn(
        "slot", _shift_right(F.col("prefix"), F.col("depth") - slot_bits)
    )
    joined = rows.select(
        F.struct("*").alias("row"), _hash_key(key).alias("hash"), _size_in_bytes(size)
    ).join(
        F.broadcast(slots) if stats.size <= BROADCAST_BUCKETS else slots,
        (_hash_prefix(F.col("hash"), slot_bits) == F.col("slot"))
        & (_hash_prefix(F.col("hash"), F.col("depth")) == F.col("prefix")),
    )
    assigned = joined.withColumn(
        "shard", F.expr("concat('b', lpad(bin(prefix), depth, '0'))")
    )
    if stats.paged:
        assigned = (
            assigned.filter("page_bytes IS NULL")
            .select("row", "shard")
            .union(_assign_overflow_pages(assigned))
        )
    data_columns = [
        F.col("row").getField(name).alias(name)
        for name in rows.columns
        if name.lower() != "shard"
    ]
    return assigned.select(*data_columns, "shard")


def write_shards(
    rows: DataFrame, folder: str, key: str, size: Column, max_bytes: int
) -> DataFrame:
    """Write each shard as one Parquet file, sorted by key, and return a DataFrame over the written files.

    Writes ``shards/shard=<name>/`` and then ``directory`` to a new ``folder``. See :func:`assign_shards` for edge cases.
    """
    directory = build_directory(rows, key, size, max_bytes)
    assigned = assign_shards(rows, key, size, directory)
    partitioned = _repartition_by_shard(assigned, directory).sortWithinPartitions(
        "shard", named(key)
    )
    partitioned.write.parquet(
        f"{folder}/shards", partitionBy="shard", compression="zstd"
    )
    directory.write.parquet(f"{folder}/directory")
    return rows.sparkSession.read.schema(assigned.schema).parquet(f"{folder}/shards")


def _repartition_by_shard(assigned: DataFrame, directory: DataFrame) -> DataFrame:
    """Repartition by prefix bits to get about one shard per task. Hashing the shard names would cause skew."""
    page_count_expr = "nvl2(page_bytes, least(n_rows, ceil(n_bytes / page_bytes)), 1)"
    num_shards = directory.selectExpr(f"coalesce(sum({page_count_expr}), 1)").first()[0]
    bits = max(1, (num_shards - 1).bit_length())
    prefix_expr = f"bigint(conv(rpad(substring(split_part(shard, '-', 1), 2), {bits}, '0'), 2, 10))"
    page_expr = "coalesce(try_cast(split_part(shard, '-', 2) AS bigint), 0)"
    return assigned.repartitionById(
        1 << bits, F.expr(f"int(({prefix_expr} + {page_expr}) % {1 << bits})")
    )


def _size_in_bytes(size: Column) -> Column:
    return F.greatest(size.cast("bigint"), F.lit(0)).alias("n_bytes")


def _hash_key(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(named(key)), 64 - HASH_BITS)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return _shift_right(key_hash, HASH_BITS - depth)


def _aggregate_bucket_stats(entries: DataFrame, *keys: Column | str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("max(largest) AS largest"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
    )


def _expand_buckets(
    entries: DataFrame, first: int, last: int, max_bytes: int
) -> DataFrame:
    """Return the buckets at depths ``first`` to ``last`` whose parent splits, each with its own ``splits`` flag."""

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    deepest = _aggregate_bucket_stats(
        entries, _hash_prefix(F.col("low"), F.lit(last)).alias("cell")
    )
    levels = deepest.withColumn(
        "depth", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    buckets = _aggregate_bucket_stats(
        levels, "depth", _hash_prefix(F.col("low"), F.col("depth")).alias("prefix")
    )
    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    return (
        buckets.withColumn("reached", (F.col("depth") == 0) | parent_splits)
        .filter("reached")
        .withColumn(
            "splits", should_split(F.col("n_bytes"), F.col("low"), F.col("high"))
        )
    )


def _assign_overflow_pages(assigned: DataFrame) -> DataFrame:
    """Split overflowing buckets into pages by cumulative size. Rows over half the limit come first, one per page.

    The generated row ids are materialized before use so that they are stable across retries.
    """
    overflow_rows = assigned.filter("page_bytes IS NOT NULL").selectExpr(
        "row",
        "shard",
        "page_bytes",
        "n_bytes <= largest AS shares",
        "if(n_bytes <= largest, n_bytes, page_bytes) AS room",
        "monotonically_increasing_id() AS serial",
    )
    with temporary_folder(assigned.sparkSession, "pages") as temp_folder:
        totals = running_sum(
            materialize(overflow_rows, temp_folder),
            ["shard"],
            ["shares", "serial"],
            "room",
            "end",
            temp_folder,
        )
        return materialize(
            totals.selectExpr(
                "row", "concat(shard, '-', (`end` - room) DIV page_bytes) AS shard"
            )
        )
