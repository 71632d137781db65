"""Run a job from this library as a separate Spark application in a subprocess."""

from __future__ import annotations

import json
import os
import pkgutil
import re
import subprocess
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from slotmill.session import build_session, get_shared_folder

_READY_SIGNAL = "ready\n"
# Application-specific settings that the child application must not inherit.
_PER_APP_CONF_PREFIXES = (
    "spark.app.",
    "spark.driver.port",
    "spark.executor.id",
    "spark.ui.",
    "spark.submit.",
)
# Reduce startup time and memory use for a driver that runs no tasks. User options come later and take precedence.
_LIGHTWEIGHT_DRIVER_JVM_OPTIONS = "-XX:+NeverActAsServerClassMachine -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=240m -Xms128m"
_NO_LIMIT = 2**31 - 1
# A job still running this long after the with block may be waiting for the parent's last executor,
# which justifies the cost of releasing that executor and restarting it later.
_LAST_EXECUTOR_SECONDS = 90


@contextmanager
def beside(
    spark: SparkSession, job: Callable[..., object], *arguments: str
) -> Iterator[subprocess.Popen]:
    """Run ``job(session, *arguments)`` concurrently in a child application that inherits this one's settings.

    Entering the context waits for the child to start, and exiting waits for the job to finish. A failed job raises
    ``CalledProcessError``, and an exception in the ``with`` block kills it. ``job`` must be a module-level function.

    The parent application may occupy the whole cluster, which would starve the child. It therefore releases half of
    its executors during the block, and more while waiting for the job, then requests them all again.
    """
    settings = _get_child_settings(spark)
    allocation = _Executors(spark)
    environment = {
        name: value
        for name, value in os.environ.items()
        if not name.startswith("PYSPARK_GATEWAY")
    }
    search_path = [
        str(Path(__file__).resolve().parents[1]),
        *filter(None, [environment.get("PYTHONPATH")]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(search_path)
    command = [
        sys.executable,
        "-m",
        __name__,
        f"{job.__module__}:{job.__name__}",
        *arguments,
    ]
    with subprocess.Popen(
        command,
        stdin=subprocess.PIPE,
        stdout=subprocess.PIPE,
        text=True,
        env=environment,
    ) as child:
        try:
            print(json.dumps(settings), file=child.stdin, flush=True)
            allocation.wait_for_one()
            if _READY_SIGNAL not in child.stdout:
                raise subprocess.CalledProcessError(child.wait(), command)
            allocation.lend_half()
            yield child
            _wait_for_exit(child, allocation)
        finally:
            child.kill()
            allocation.take_back()
    if child.returncode:
        raise subprocess.CalledProcessError(child.returncode, command)


class _Executors:
    """Release and restore statically allocated executors. A no-op in local mode or with dynamic allocation."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.manager = _fixed_allocation(spark)
        self.lent: list[str] = []
        self.most = 0

    def wait_for_one(self) -> None:
        if self.manager:
            _wait_for_executor(self.spark)

    def lend_half(self) -> None:
        executor_ids = self._held()
        self._keep(executor_ids, len(executor_ids) - len(executor_ids) // 2)

    def lend_most(self) -> None:
        """Release all executors but one for later work, or the sole executor if none has been released yet."""
        executor_ids = self._held()
        self._keep(executor_ids, 1 if self.lent or len(executor_ids) > 1 else 0)

    def lend_all(self) -> None:
        self._keep(self._held(), 0)

    def take_back(self) -> None:
        if self.lent:
            conf = self.spark.sparkContext.getConf()
            # A standalone cluster limits the cores of an application, but not the number of its executors.
            is_standalone = conf.get("spark.master").startswith("spark://")
            requested_count = (
                _NO_LIMIT
                if is_standalone
                else int(conf.get("spark.executor.instances", "0"))
            )
            self._ask_for(max(requested_count, self.most))

    def _held(self) -> list[str]:
        executor_ids = (
            self.manager.getExecutorIds().mkString(" ").split() if self.manager else ()
        )
        return sorted(set(executor_ids).difference(self.lent), key=int)

    def _keep(self, executor_ids: list[str], count: int) -> None:
        """Kill all but the oldest ``count`` executors. Each kill lowers the target count, preventing replacement."""
        if excess_ids := executor_ids[count:]:
            self.lent += excess_ids
            self.most = max(self.most, len(executor_ids))
            self._ask_for(len(executor_ids))
            for executor_id in excess_ids:
                self.manager.killExecutor(executor_id)

    def _ask_for(self, count: int) -> None:
        self.manager.requestTotalExecutors(
            count, 0, self.spark._jvm.PythonUtils.toScalaMap({})
        )


def _wait_for_exit(child: subprocess.Popen, allocation: _Executors) -> None:
    if child.poll() is None:
        allocation.lend_most()
    try:
        child.communicate(timeout=_LAST_EXECUTOR_SECONDS)
    except subprocess.TimeoutExpired:
        allocation.lend_all()
        child.communicate()


def _fixed_allocation(spark: SparkSession):
    """Return the JVM SparkContext, or None in local mode or when dynamic allocation is enabled."""
    sc = spark.sparkContext
    is_dynamic = (
        sc.getConf().get("spark.dynamicAllocation.enabled", "false").strip().lower()
        == "true"
    )
    return None if is_dynamic or sc.master.startswith("local") else sc._jsc.sc()


def _wait_for_executor(spark: SparkSession) -> None:
    spark.range(1, numPartitions=1).collect()


def _get_child_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: value
        for key, value in spark.sparkContext.getConf().getAll()
        if not key.startswith(_PER_APP_CONF_PREFIXES)
    }
    settings["spark.sql.shuffle.partitions"] = spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings["spark.checkpoint.dir"] = get_shared_folder(spark)
    if not spark.sparkContext._jsc.isLocal():
        options_key = "spark.driver.defaultJavaOptions"
        settings[options_key] = (
            f"{_LIGHTWEIGHT_DRIVER_JVM_OPTIONS} {settings.get(options_key, '')}".strip()
        )
    # Each application starts its own local-cluster, so halve the child's workers to avoid overloading the machine.
    if local_cluster := re.fullmatch(
        r"local-cluster\[\s*(\d+)(.*)", settings["spark.master"]
    ):
        settings["spark.master"] = (
            f"local-cluster[{max(1, int(local_cluster[1]) // 2)}{local_cluster[2]}"
        )
    return settings


def _main(job: str, *arguments: str) -> None:
    job_func = pkgutil.resolve_name(job)
    with build_session(job, settings=json.loads(sys.stdin.readline())) as spark:
        print(end=_READY_SIGNAL, flush=True)
        # Avoid a deadlock: locking a table without an executor would block the parent, which would never release one.
        _wait_for_executor(spark)
        job_func(spark, *arguments)


if __name__ == "__main__":
    _main(*sys.argv[1:])
