"""Tests that a second Spark application can run even when the first holds every executor in the cluster."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import SparkConf

from slotmill import applications
from slotmill.applications import beside


class FakeSaturatedCluster:
    """Fake cluster manager that has allocated all of its executors to one application."""

    def __init__(self, num_executors: int, freed: Path):
        self.held = [str(index) for index in range(num_executors)]
        self.asked = num_executors
        self.freed = freed

    def context(self) -> Mock:
        return Mock(
            getExecutorIds=self.names,
            requestTotalExecutors=self.ask_for,
            killExecutor=self.end,
        )

    def names(self) -> Mock:
        return Mock(mkString=lambda separator: separator.join(self.held))

    def ask_for(self, num_executors: int, *locality_preferences) -> None:
        self.asked = num_executors

    def end(self, executor_id: str) -> None:
        self.held.remove(executor_id)
        self.asked -= 1
        self.freed.touch()


def run_on_a_freed_executor(spark, freed: str) -> None:
    deadline = time.monotonic() + 30
    while not Path(freed).exists():
        assert time.monotonic() < deadline, "No executor was given up."
        time.sleep(0.05)


def full_cluster(num_executors: int, tmp_path, monkeypatch) -> FakeSaturatedCluster:
    cluster = FakeSaturatedCluster(num_executors, tmp_path / "freed")
    monkeypatch.setattr(
        applications,
        "_fixed_allocation",
        lambda spark: cluster.context(),
        raising=False,
    )
    return cluster


@pytest.mark.parametrize(
    ("executors", "patience", "for_the_block", "for_the_wait"),
    [(5, 90, 3, 1), (1, 90, 1, 0), (2, 0, 1, 0)],
)
def test_releases_executors_for_child_job_and_requests_them_back(
    spark, tmp_path, monkeypatch, executors, patience, for_the_block, for_the_wait
):
    monkeypatch.setattr(applications, "_LAST_EXECUTOR_SECONDS", patience, raising=False)
    cluster = full_cluster(executors, tmp_path, monkeypatch)
    with beside(spark, run_on_a_freed_executor, str(cluster.freed)):
        assert len(cluster.held) == cluster.asked == for_the_block
    assert len(cluster.held) == for_the_wait
    assert cluster.asked == executors


def test_exception_in_with_block_kills_child_job_and_reclaims_executors(
    spark, tmp_path, monkeypatch
):
    cluster = full_cluster(4, tmp_path, monkeypatch)
    with pytest.raises(KeyError), beside(
        spark, run_on_a_freed_executor, str(tmp_path / "never")
    ) as child:
        raise KeyError
    assert child.returncode < 0
    assert (len(cluster.held), cluster.asked) == (2, 4)


@pytest.mark.parametrize(
    ("master", "dynamic", "lends"),
    [
        ("spark://host:7077", "false", True),
        ("yarn", "false", True),
        ("yarn", "true", False),
        ("local", "false", False),
    ],
)
def test_releases_executors_only_on_clusters_with_static_allocation(
    master, dynamic, lends
):
    conf = SparkConf(loadDefaults=False).set("spark.dynamicAllocation.enabled", dynamic)
    session = Mock(sparkContext=Mock(master=master, getConf=lambda: conf))
    assert (applications._fixed_allocation(session) is not None) == lends


@pytest.mark.parametrize(
    ("master", "handed_on"),
    [
        ("local-cluster[4,2,1024]", "local-cluster[2,2,1024]"),
        ("local-cluster[1,2,1024]", "local-cluster[1,2,1024]"),
        ("spark://host:7077", "spark://host:7077"),
    ],
)
def test_child_job_reuses_shared_master_and_downsizes_local_cluster(
    spark, monkeypatch, master, handed_on
):
    parent_conf = spark.sparkContext.getConf().setMaster(master)
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: parent_conf)
    settings = applications._get_child_settings(spark)
    assert (settings["spark.master"], settings["spark.driver.host"]) == (
        handed_on,
        parent_conf.get("spark.driver.host"),
    )
