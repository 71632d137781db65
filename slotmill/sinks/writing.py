"""Helpers for appending files to a directory that other jobs have written to."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def build_append_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Build an append-mode writer with its own temporary directory.

    With the default directory, Hadoop's output committer would also commit the completed tasks of an earlier
    killed job, duplicating their rows.
    """
    writer = df.write.mode("append").partitionBy(list(partition_by))
    return writer.option(
        "mapreduce.job.application.attempt.id",
        random.SystemRandom().randrange(1, 2**31),
    )
