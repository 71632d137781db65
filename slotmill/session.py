"""Helpers for Spark sessions and the shared folder that holds checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch is small but spans many output partitions; keep its file writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Files are appended to existing store partitions, and cached listings would miss them until REFRESH TABLE.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    # Streaming queries replan every micro-batch, so planning overhead adds latency.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in a cloned session, which would otherwise recompile its code and start new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "slotmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="slotmill-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session, overriding the given SQL settings."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a DataFrame to a clone of its session, so the given SQL settings do not affect other jobs."""
    return bind_to_session(clone_session(df.sparkSession, settings), df)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to another session in this application, to plan and run it with that session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, df._jdf.queryExecution().analyzed()),
        spark,
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session-wide SQL settings under a lock, and restore them on exit.

    Intended for short blocks that start a stream, which copies the settings. Other jobs use :func:`with_settings`.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
