"""Coverage and latency metrics for the live feed."""

from __future__ import annotations

import operator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.times import period_start
from slotmill.indexing.transactions import transactions
from slotmill.operators.ordered import number_rows, number_runs


def find_coverage_gaps(listings: DataFrame, notifications: DataFrame) -> DataFrame:
    """Find gaps to backfill: maximal ranges of listed slots in which the live feed delivered no signatures."""
    observations = listings.selectExpr("signature", "slot", "false AS heard").union(
        notifications.selectExpr("signature", "NULL", "true")
    )
    signatures = observations.groupBy("signature").agg(
        F.expr("max(slot) AS slot"), F.expr("max(heard) AS heard")
    )
    slots = (
        signatures.filter("slot IS NOT NULL")
        .groupBy("slot")
        .agg(F.expr("max(heard) AS heard"), F.expr("count(*) AS signatures"))
    )
    missed_slots = number_runs(slots, [], ["slot"], "heard", operator.eq).filter(
        "NOT heard"
    )
    return (
        missed_slots.groupBy("run_no")
        .agg(
            F.expr("min(slot) AS first_slot"),
            F.expr("max(slot) AS last_slot"),
            F.expr("count(*) AS dark_slots"),
            F.expr("sum(signatures) AS missed_signatures"),
        )
        .drop("run_no")
    )


def compute_delivery_lag(documents: DataFrame, notifications: DataFrame) -> DataFrame:
    """Compute delivered transaction counts and exact latency percentiles per hour of block time."""
    first_received = notifications.groupBy("signature").agg(
        F.expr("min(received_at) AS received_at")
    )
    lags = (
        transactions(documents)
        .filter("block_time IS NOT NULL")
        .join(first_received, "signature", "left")
        .select(
            period_start("block_time", timedelta(hours=1)).alias("hour_start"),
            F.expr("received_at IS NOT NULL AS was_heard"),
            F.expr("unix_micros(received_at) - unix_micros(block_time) AS lag"),
            "fetch_id",
        )
    )
    ranked = number_rows(lags, ["hour_start", "was_heard"], ["lag", "fetch_id"])

    def percentile_sql(percentile: int) -> str:
        return (
            f"max(if(position = ({percentile} * group_size + 99) div 100, lag, NULL))"
        )

    return ranked.groupBy("hour_start").agg(
        F.expr("count(*) AS transactions"),
        F.expr("count(lag) AS heard"),
        F.expr(f"{percentile_sql(50)} AS median_lag_us"),
        F.expr(f"{percentile_sql(95)} AS p95_lag_us"),
        F.expr("max(lag) AS max_lag_us"),
    )
