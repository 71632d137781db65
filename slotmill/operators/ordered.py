"""Skew-resistant window functions for groups of any size.

A standard window sorts each key in one task. Here the rows are range-partitioned by the key and sort columns instead,
which splits a hot key into evenly sized blocks. Each block is processed independently, and a summary with one row per
block carries state across block boundaries. Only keys that span a boundary need the summary, so it has fewer than two
rows per partition and is safe to broadcast.

Keys must not be null. Sort order is always ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmill.operators.evaluation import materialize


class _OrderedBlocks:
    """Rows range-partitioned into ordered blocks, with window specs for use within and across blocks."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        within: str | None = None,
    ):
        # Range bounds are sampled, so materialize the block IDs to keep them consistent for all readers.
        partitioned = rows.repartitionByRange(*keys, *order_by)
        self.rows = materialize(
            partitioned.selectExpr(
                "*", "spark_partition_id() AS _block", "0 AS _whole"
            ),
            within,
        )
        self.keys = list(keys) or ["_whole"]
        self.order = F.struct(*order_by)
        self.block = Window.partitionBy("_block", *self.keys)
        self.within = self.block.orderBy(*order_by)
        self.so_far = self.within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.group = Window.partitionBy(*self.keys)
        self.across = self.group.orderBy("_block")
        self.earlier_blocks = self.across.rowsBetween(Window.unboundedPreceding, -1)

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per block and key, keeping only keys that span multiple blocks."""
        summary = rows.groupBy("_block", *self.keys).agg(*aggregates)
        return summary.withColumn("_blocks", F.count("*").over(self.group)).filter(
            "_blocks > 1"
        )

    def attach(
        self, rows: DataFrame, summary: DataFrame, *state_cols: Column
    ) -> DataFrame:
        """Broadcast-join the cross-block state to each row. It is null for keys with only one block."""
        block_state = F.broadcast(summary.select("_block", *self.keys, *state_cols))
        return rows.join(block_state, ["_block", *self.keys], "left")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    within: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``.

    Intermediate data is written to the folder ``within``, if given.
    """
    blocks = _OrderedBlocks(rows, keys, order_by, within)
    numbered = blocks.rows.withColumns(
        {
            "_position": F.row_number().over(blocks.within),
            "_size": F.count("*").over(blocks.block),
        }
    )
    joined = blocks.attach(
        numbered,
        blocks.summarise(blocks.rows, F.count("*").alias("_rows")),
        F.sum("_rows").over(blocks.earlier_blocks).alias("_before"),
        F.sum("_rows").over(blocks.group).alias("_total"),
    )
    return joined.select(
        *rows.columns,
        F.expr("coalesce(_before, 0) + _position AS position"),
        F.expr("coalesce(_total, _size) AS group_size"),
    )


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    is_same_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``run_no``, which numbers each group's runs of consecutive rows from 1 (gaps and islands).

    ``is_same_run`` receives ``value_col`` of the previous and current rows, and returns whether they belong to the
    same run. ``order_by`` must have no ties.
    """
    blocks = _OrderedBlocks(rows, keys, order_by)

    def flag_continuation(previous: Column, current_col: str) -> Column:
        return F.coalesce(is_same_run(previous, F.col(current_col)), F.lit(False)).cast(
            "int"
        )

    flagged = blocks.rows.withColumn(
        "_opens", 1 - flag_continuation(F.lag(value_col).over(blocks.within), value_col)
    )
    summary = blocks.summarise(
        flagged,
        F.sum("_opens").alias("_runs"),
        F.min_by(value_col, blocks.order).alias("_first"),
        F.max_by(value_col, blocks.order).alias("_last"),
    ).withColumn(
        "_joined", flag_continuation(F.lag("_last").over(blocks.across), "_first")
    )
    run_offset = F.sum(F.expr("_runs - _joined")).over(blocks.across) - F.col("_runs")
    numbered = flagged.withColumn("_run", F.sum("_opens").over(blocks.so_far))
    joined = blocks.attach(numbered, summary, run_offset.alias("_shift"))
    return joined.select(*rows.columns, F.expr("_run + coalesce(_shift, 0) AS run_no"))


def fill_forward(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` with the group's last non-null value, with no lookback limit."""
    blocks = _OrderedBlocks(rows, keys, order_by)
    filled = blocks.rows.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(blocks.so_far)
    )
    last_non_null = F.max_by(value_col, F.when(F.isnotnull(value_col), blocks.order))
    joined = blocks.attach(
        filled,
        blocks.summarise(blocks.rows, last_non_null.alias("_latest")),
        F.last("_latest", ignorenulls=True)
        .over(blocks.earlier_blocks)
        .alias("_inherited"),
    )
    return joined.withColumn(value_col, F.coalesce(value_col, "_inherited")).select(
        *rows.columns
    )


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    within: str | None = None,
) -> DataFrame:
    """Replace ``value_col`` with its running maximum in each group.

    Intermediate data is written to the folder ``within``, if given.
    """
    blocks = _OrderedBlocks(rows, keys, order_by, within)
    joined = blocks.attach(
        blocks.rows.withColumn(value_col, F.max(value_col).over(blocks.so_far)),
        blocks.summarise(blocks.rows, F.max(value_col).alias("_greatest")),
        F.max("_greatest").over(blocks.earlier_blocks).alias("_inherited"),
    )
    return joined.withColumn(value_col, F.greatest(value_col, "_inherited")).select(
        *rows.columns
    )


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the running sum of ``value_col`` in each group.

    Intermediate data is written to the folder ``within``, if given.
    """
    blocks = _OrderedBlocks(rows, keys, order_by, within)
    joined = blocks.attach(
        blocks.rows.withColumn(output_col, F.sum(value_col).over(blocks.so_far)),
        blocks.summarise(blocks.rows, F.sum(value_col).alias("_total")),
        F.sum("_total").over(blocks.earlier_blocks).alias("_inherited"),
    )
    return joined.select(
        *rows.columns,
        (F.col(output_col) + F.zeroifnull("_inherited")).alias(output_col),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with a struct of the previous row's ``order_by`` columns, or null for a group's first row.

    ``order_by`` must have no ties.
    """
    blocks = _OrderedBlocks(rows, keys, order_by, within)
    joined = blocks.attach(
        blocks.rows.withColumn(output_col, F.lag(blocks.order).over(blocks.within)),
        blocks.summarise(blocks.rows, F.max(blocks.order).alias("_last")),
        F.lag("_last").over(blocks.across).alias("_inherited"),
    )
    return joined.select(
        *rows.columns, F.coalesce(output_col, "_inherited").alias(output_col)
    )


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    index_col: str,
    value_col: str,
    offset: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the group's row at ``index_col + offset``, or null if absent.

    This is ``lead`` or ``lag`` for rows that are already numbered. Each window partition holds a pair of rows
    rather than a whole group.
    """
    pair_window = Window.partitionBy(
        *keys, F.expr(f"{index_col} - if(_lends, {offset}, 0)")
    )
    return (
        rows.withColumn("_lends", F.expr("explode(array(false, true))"))
        .withColumn(
            output_col, F.expr(f"max(if(_lends, {value_col}, NULL))").over(pair_window)
        )
        .filter("NOT _lends")
        .drop("_lends")
    )
