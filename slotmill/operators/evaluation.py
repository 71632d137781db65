"""Helpers that control when and how often Spark evaluates a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotmill.session import get_shared_folder, with_settings

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder, or its subfolder ``within``, and read the result back.

    This truncates the lineage and survives executor loss. Downstream steps see the table's actual size and read
    only the columns they need.
    """
    path = f"{within or get_shared_folder(rows.sparkSession)}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, as a lightweight alternative to :func:`materialize` for tight loops.

    The plan's size estimate is preserved, so a loop must not self-join the result: the estimate would be squared
    in every iteration, until planning stalls.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Save rows with :func:`materialize` or :func:`checkpoint`, evaluating SQL aggregates in the same pass."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *[F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        )
    )
    return saved, observation.get


def with_fixed_partitioning(rows: DataFrame, row_count: int) -> DataFrame:
    """Return ``rows`` with adaptive execution disabled and shuffle partitions sized for ``row_count``.

    Each iteration then runs as a single job, and its checkpoint preserves the partitioning for the next one. The
    settings apply to all derived DataFrames until they are rebound with :func:`slotmill.session.bind_to_session`.
    """
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(
        2,
        row_count // MAX_ROWS_PER_TASK,
        min(default_partitions, row_count // MIN_ROWS_PER_TASK),
    )
    return with_settings(
        rows,
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    persisted = with_settings(
        rows, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    ).persist()
    try:
        yield rows
    finally:
        persisted.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table covers the portion of its files that will be read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    With a plain projection, the optimizer would inline the expression into every filter on one of the fields.
    """
    return rows.select("*", F.inline(F.array(struct)))


def create_local_dataframe(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, record)) for record in records],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
