"""Tests for shard assignment against a reference implementation that recursively splits hash buckets."""

from collections import Counter

from pyspark.sql import functions as F

from slotmill.llm import plans, presets, sharding
from slotmill.llm.sharding import assign_shards, build_directory, write_shards
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, get_final_plan, rows
from tests.llm.corpus import with_conflicting_columns


def split(records, max_size, prefix=""):
    if len(records) <= 1 or sum(size for _, size, _ in records) <= max_size:
        return [(key, size, f"b{prefix}") for key, size, _ in records]
    buckets = {
        bit: [record for record in records if record[2][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for bit, bucket in buckets.items()
        for row in split(bucket, max_size, prefix + bit)
    ]


def test_splits_only_oversized_buckets(spark, monkeypatch):
    df = spark.range(1500).selectExpr(
        "id", "if(id % 10 = 0, 990 + id % 23, id % 7) AS size"
    )
    hashed_rows = [
        (key, size, f"{key_hash % 2**64:064b}")
        for key, size, key_hash in rows(df.select("*", F.xxhash64("id")))
    ]
    expected = split(hashed_rows, 1000)
    assert max(len(shard) for _, _, shard in expected) > sharding.BITS_PER_PASS + 1
    directory = build_directory(df, "id", F.col("size"), 1000)
    assert_rows_equal(assign_shards(df, "id", F.col("size"), directory), expected)
    monkeypatch.setattr(sharding, "BROADCAST_BUCKETS", 0)
    assert_rows_equal(
        assigned_df := assign_shards(df, "id", F.col("size"), directory), expected
    )
    assert not any(
        slow_operator in get_final_plan(assigned_df)
        for slow_operator in ("Python", "NestedLoop")
    )


def test_writes_one_file_per_shard_with_overflow_pages_for_hot_and_null_keys(
    spark, tmp_path
):
    records = (
        [(7, "x" * 30, "old")] * 10
        + [(None, "y" * 40, None)] * 5
        + [(1, None, "old"), (2, "z" * 500, "old")]
    )
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, "doc_id long, text string, shard string")
    )
    written_df = write_shards(df, str(tmp_path), "doc_id", F.octet_length("text"), 100)
    assert sorted(written_df.columns) == sorted(df.columns)
    actual = rows(written_df.select("doc_id", "text", "shard"))
    assert Counter(row[:2] for row in actual) == Counter(
        record[:2] for record in records
    )
    sizes_by_shard = {
        shard: [len(text or "") for _, text, row_shard in actual if row_shard == shard]
        for _, _, shard in actual
    }
    assert all(sum(sizes) <= 100 or sizes == [500] for sizes in sizes_by_shard.values())
    assert len({shard for key, _, shard in actual if key == 7}) == 4
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(sizes_by_shard)


def test_fills_overflow_pages_by_byte_size(spark):
    df = spark.range(501).selectExpr("7 AS key", "if(id = 0, 900, 1) AS size")
    size_col = F.col("size")
    assigned_df = assign_shards(
        df, "key", size_col, build_directory(df, "key", size_col, 1000)
    )
    assert_rows_equal(
        assigned_df.groupBy("shard").sum("size"), [("b-0", 900), ("b-1", 500)]
    )


def test_document_shards_plan_matches_reference_and_scales_write_tasks(
    spark, folder, texts, monkeypatch
):
    monkeypatch.setattr(presets, "SHARD_BYTES", 30_000)
    hashes = rows(spark.range(len(texts)).select("id", F.xxhash64("id")))
    expected = split(
        [
            (doc_id, len((texts[doc_id] or "").encode()), f"{key_hash % 2**64:064b}")
            for doc_id, key_hash in hashes
        ],
        30_000,
    )
    assert_rows_equal(
        result := plans.document_shards(spark, folder).select(
            "doc_id", "n_bytes", "shard"
        ),
        expected,
    )
    task_ids = {path.rpartition("/")[2].split("-")[1] for path in result.inputFiles()}
    assert len(task_ids) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert rows(write_shards(spark.range(0), str(tmp_path), "id", F.lit(1), 10)) == []
