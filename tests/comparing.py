"""Helpers for comparing results from Spark, DuckDB and plain Python, ignoring row order."""

from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from slotmill.sources.schemas import SCHEMAS_BY_TABLE


def plain(value):
    """Normalise a value for comparison: datetimes to naive UTC, decimals to ints, and lists and structs to tuples."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value


def rows(df) -> list[tuple]:
    """Collect a DataFrame as normalised tuples, preserving row order."""
    return [plain(row) for row in df.toArrow().to_pylist()]


def assert_rows_equal(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared approximately."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
            for value in row
        )

    actual_rows = sorted(rows(df), key=sort_key)
    expected_rows = sorted(map(plain, expected), key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == with_float_tolerance(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS_BY_TABLE:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql)


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_scan_metric(df, metric: str) -> int:
    """Sum a metric over a DataFrame's file scans. The DataFrame must already have been collected."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())
