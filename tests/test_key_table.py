"""Tests for the cost of an insert: stored keys scanned, data shuffled, and number of Spark jobs."""

import re
import uuid

import pytest

from slotmill.session import overridden
from slotmill.sinks import key_table
from slotmill.sinks.table import Table
from tests.comparing import get_final_plan, rows, sum_scan_metric

NUM_STORED_KEYS = 400_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    populated_table = Table(
        spark, str(tmp_path_factory.mktemp("table")), "id bigint", ["id"]
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert populated_table.insert(spark.range(NUM_STORED_KEYS)) == NUM_STORED_KEYS
    return populated_table


def found(table, batch_df):
    return table.key_table(table.commits.latest()).found_in_buckets(batch_df)


def test_lookup_of_few_keys_prunes_buckets(spark, table):
    matches_df = found(table, spark.range(NUM_STORED_KEYS - 2, NUM_STORED_KEYS + 1))
    assert len(matches_df.collect()) == 2
    assert sum_scan_metric(matches_df, "numOutputRows") < NUM_STORED_KEYS / 100
    assert re.search(
        "SelectedBucketsCount: [123] out of 16", get_final_plan(matches_df)
    )


def test_small_batch_scans_small_fraction_of_each_bucket(spark, table):
    matches_df = found(table, spark.range(-40, 40))
    assert (
        len(matches_df.collect()) == 40
        and sum_scan_metric(matches_df, "numOutputRows") <= 80 * 1000
    )


@pytest.mark.parametrize(
    "hashed_keys", [key_table.HASHED_KEYS, 0], ids=["hashed", "merged"]
)
def test_large_batch_join_shuffles_only_batch_side(
    spark, table, monkeypatch, hashed_keys
):
    monkeypatch.setattr(key_table, "HASHED_KEYS", hashed_keys)
    matches_df = found(table, spark.range(-5000, 5000))
    plan = get_final_plan(matches_df)
    assert len(rows(matches_df)) == 5000 and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and plan.index("FileScan") < plan.index(
        "Exchange"
    ) < plan.index("Range")


def test_job_count_does_not_grow_with_batch_size(spark, table):
    def count_insert_jobs(batch_size: int) -> int:
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := uuid.uuid4().hex
        )
        assert table.insert(spark.range(batch_size)) == 0
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 0 < count_insert_jobs(NUM_STORED_KEYS) <= count_insert_jobs(5000)


def test_segment_compaction_and_rebucketing_preserve_all_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_table, "RECENT_KEYS", 0)
    monkeypatch.setattr(key_table, "KEYS_PER_BUCKET", 20)
    table = Table(spark, str(tmp_path), "id bigint", ["id"])
    layouts = []
    for batch_size, expected_inserts in (
        (100, 100),
        (110, 10),
        (120, 10),
        (170, 50),
        (170, 0),
    ):
        assert table.insert(spark.range(batch_size)) == expected_inserts
        key_metadata = table.commits.latest()["keys"]
        layouts.append(
            (key_metadata["buckets"], sorted(key_metadata["segments"].values()))
        )
        # Simulate a new Spark application, which starts with an empty catalog.
        for (table_name,) in rows(
            spark.sql("SHOW TABLES LIKE 'slotmill_keys_*'").select("tableName")
        ):
            spark.sql(f"DROP TABLE {table_name}")
    assert layouts == [
        (8, [100]),
        (8, [10, 100]),
        (8, [20, 100]),
        (16, [170]),
        (16, [170]),
    ]


def test_insert_deduplicates_against_rows_written_before_first_commit(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/plain")
    assert (
        Table(spark, f"{tmp_path}/plain", "id bigint", ["id"]).insert(spark.range(8))
        == 3
    )
