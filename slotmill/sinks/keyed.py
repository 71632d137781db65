"""A streaming upsert table with one current row per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import files
from slotmill.operators.evaluation import cached
from slotmill.operators.joins import is_large, prefilter_by_keys
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.writing import build_append_writer


class KeyedTable:
    """Merge-on-read upserts on plain Parquet: batches append changed rows, and reads return the latest row per key.

    Write cost scales with the changes rather than the table size. Replays are idempotent: a replayed batch reads
    only rows from earlier batches and appends the same values again. The first batch of each epoch writes a full
    snapshot, so readers need only the last two epoch folders however long the stream has run.

    Batch ids come from the stream's checkpoint, so a table must always be used with the same checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_epoch: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.batches_per_epoch = batches_per_epoch
        files.make_folder(spark, f"{self.path}/0")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._changes())

    @contextmanager
    def with_earlier_rows(
        self, changes: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the union of ``changes`` and the table's rows before this batch, flagged by the ``changed`` column.

        Previous rows whose ``keys`` do not appear in ``changes`` may be omitted.
        """
        history = self._changes().filter(f"batch_id < {batch_id}")
        with cached(changes) if is_large(history) else nullcontext():
            previous = self._latest(
                prefilter_by_keys(history, changes, keys)
            ).withColumn("changed", F.lit(False))
            yield changes.withColumn("changed", F.lit(True)).unionByName(
                previous, allowMissingColumns=True
            )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. This has the signature of a ``foreachBatch`` sink."""
        epoch, batch_offset = divmod(batch_id, self.batches_per_epoch)
        if epoch and not batch_offset:
            history = self._changes().filter(f"batch_id < {batch_id}")
            rows = self._latest(
                rows.withColumn("batch_id", F.lit(batch_id)).unionByName(history)
            )
        build_append_writer(
            rows.withColumn("batch_id", F.expr(f"{batch_id}L")), ()
        ).parquet(f"{self.path}/{epoch}")

    def _changes(self) -> DataFrame:
        epochs = sorted(map(int, files.list_subfolders(self.spark, self.path)))[-2:]
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(*(f"{self.path}/{epoch}" for epoch in epochs))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("batch_id")]).drop("batch_id")
