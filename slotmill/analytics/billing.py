"""Billing plan reports from stored events: status history and gaps in receipt numbers."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import as_long, as_string, with_json, with_payload
from slotmill.operators.ordered import number_runs, with_neighbour

_MAX_RECEIPT_NUMBER = 2**32 - 1


def build_status_history(events: DataFrame, event_name: str) -> DataFrame:
    """Build an SCD Type 2 status history per plan, with ``valid_from``, ``valid_to`` and ``is_current``."""
    status_events = events.filter(F.col("event_name") == event_name)
    changes = with_payload(
        status_events, "struct<plan: variant, status: struct<variant: variant>>"
    ).select(
        as_string("doc.plan").alias("plan_id"),
        as_string("doc.status.variant").alias("status"),
        "event_time",
        "event_id",
    )
    runs = number_runs(
        changes.dropna(), ["plan_id"], ["event_time", "event_id"], "status", operator.eq
    )
    periods = runs.groupBy("plan_id", "run_no", "status").agg(
        F.expr("min(event_time) AS valid_from"), F.expr("count(*) AS events")
    )
    return with_neighbour(
        periods, ["plan_id"], "run_no", "valid_from", 1, "valid_to"
    ).selectExpr(
        "plan_id",
        "cast(run_no AS int) AS period_no",
        "status",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "events",
    )


def find_consecutive_receipt_ranges(events: DataFrame, event_name: str) -> DataFrame:
    """Find ranges of consecutive receipt numbers per plan, with the preceding gap size in ``missing_before``."""
    receipt_events = events.filter(F.col("event_name") == event_name)
    receipts = (
        with_json(
            receipt_events, "event_data", "struct<plan: variant, receipt_no: variant>"
        )
        .select(
            as_string("doc.plan").alias("plan_id"),
            as_long("doc.receipt_no").alias("receipt_no"),
        )
        .filter(
            f"plan_id IS NOT NULL AND receipt_no BETWEEN 0 AND {_MAX_RECEIPT_NUMBER}"
        )
        .distinct()
    )
    numbered = number_runs(
        receipts,
        ["plan_id"],
        ["receipt_no"],
        "receipt_no",
        lambda prev, curr: curr == prev + 1,
    )
    runs = numbered.groupBy("plan_id", "run_no").agg(
        F.expr("min(receipt_no) AS first_receipt"),
        F.expr("max(receipt_no) AS last_receipt"),
    )
    return with_neighbour(
        runs, ["plan_id"], "run_no", "last_receipt", -1, "previous_receipt"
    ).selectExpr(
        "plan_id",
        "first_receipt",
        "last_receipt",
        "first_receipt - previous_receipt - 1 AS missing_before",
    )
