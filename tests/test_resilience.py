"""Test task retries and the storage location of intermediate results."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.operators.evaluation import (
    checkpoint,
    with_fixed_partitioning,
    materialize,
    save_with_metrics,
)
from slotmill.session import overridden, get_shared_folder
from slotmill.sinks.table import Table
from tests.comparing import get_final_plan


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it emits all of its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost task, made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retried_tasks_write_each_row_once(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", ["id"])
    assert [
        table.insert(fail_first_task_attempts(spark.range(0, size, numPartitions=2)))
        for size in (50_000, 80_000)
    ] == [50_000, 30_000]
    assert table.read().count() == table.read().distinct().count() == 80_000


@pytest.mark.parametrize("save", [checkpoint, materialize])
def test_retried_tasks_do_not_double_count_metrics(spark, save):
    saved_df, metrics = save_with_metrics(
        save,
        fail_first_task_attempts(spark.range(0, 50_000, numPartitions=2)),
        rows="count(*)",
    )
    assert saved_df.count() == metrics["rows"] == 50_000


def test_temporary_folder_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "precious").write_text("kept")
    session = MagicMock(
        wraps=spark,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        conf={"spark.checkpoint.dir": str(tmp_path)},
    )
    with temporary_folder(session, "steps") as folder:
        assert (
            Path(folder).parent == tmp_path
            and materialize(spark.range(3), folder).count() == 3
        )
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_overridden_settings_are_restored_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.slotmill.made.up": "x"}
    with pytest.raises(ZeroDivisionError), overridden(spark, settings):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_job_settings_do_not_leak_into_session(spark):
    counts_df = (
        with_fixed_partitioning(spark.range(100), 100).groupBy(F.expr("id % 7")).count()
    )
    assert checkpoint(
        counts_df
    ).rdd.getNumPartitions() == 2 and "Adaptive" not in get_final_plan(counts_df)
    assert "Adaptive" in get_final_plan(
        spark.range(100).groupBy(F.expr("id % 7")).count()
    )
    assert (
        SparkSession.getActiveSession().conf.get("spark.sql.adaptive.enabled") == "true"
    )
