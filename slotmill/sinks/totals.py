"""Running totals per key that a stream updates incrementally without reading the current values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import files
from slotmill.sinks.writing import build_append_writer


@dataclass
class RunningTotals:
    """Merge-on-read totals: each batch appends its partial aggregates, and reads merge them using ``combine``.

    ``combine`` maps each non-key column to a SQL aggregate function. A replayed batch appends identical rows, which
    are deduplicated on read. The first batch of each epoch compacts all earlier rows into its output, so readers need
    only one epoch folder however long the stream has run, and the cost of every other batch scales with its changes.

    Batch ids come from the stream's checkpoint, so a table must always be used with the same checkpoint.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Mapping[str, str]
    batches_per_epoch: int = 64

    def __post_init__(self) -> None:
        files.make_folder(self.spark, f"{self.path}/0/_complete")

    def read(self) -> DataFrame:
        """Return the current totals for each key."""
        return self._folded(self._changes(self._latest_epoch()))

    def accumulate(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's partial aggregates, one row per key. This has the signature of a ``foreachBatch`` sink."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        rows = changes.withColumn("batch_id", batch_id_col)
        epoch = batch_id // self.batches_per_epoch
        if epoch and batch_id % self.batches_per_epoch == 0:
            rows = self._folded(rows.unionByName(self._changes(epoch - 1))).withColumn(
                "batch_id", batch_id_col
            )
        build_append_writer(rows, ()).parquet(f"{self.path}/{epoch}")
        files.make_folder(self.spark, f"{self.path}/{epoch}/_complete")

    def _latest_epoch(self) -> int:
        epochs = sorted(
            map(int, files.list_subfolders(self.spark, self.path)), reverse=True
        )
        return next(
            epoch
            for epoch in epochs
            if files.exists(self.spark, f"{self.path}/{epoch}/_complete")
        )

    def _changes(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            f"{self.path}/{epoch}"
        )

    def _folded(self, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in self.combine.items()
        ]
        return (
            changes.repartition(*self.keys)
            .distinct()
            .groupBy(*self.keys)
            .agg(*agg_exprs)
        )
