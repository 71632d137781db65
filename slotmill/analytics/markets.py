"""Price analytics from stored exchange events. A swap's price is its quote amount divided by its base amount."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import (
    as_amount,
    as_long,
    as_string,
    with_json,
    with_payload,
)
from slotmill.functions.times import period_start
from slotmill.operators.evaluation import with_struct_fields
from slotmill.operators.ordered import fill_forward

SWAP_SUFFIX = "_SwapExecuted"


def extract_swaps(events: DataFrame) -> DataFrame:
    """Extract swaps with ``pool``, both amounts and ``price``, excluding fallback records and zero base amounts."""
    swap_events = events.filter(f"endswith(event_name, '{SWAP_SUFFIX}')")
    parsed = with_payload(
        swap_events,
        "struct<pool: variant, base_amount: variant, quote_amount: variant>",
    )
    fields = F.struct(
        as_string("doc.pool").alias("pool"),
        as_amount("doc.base_amount").alias("base_amount"),
        as_amount("doc.quote_amount").alias("quote_amount"),
    )
    valid_swaps = with_struct_fields(parsed, fields).filter(
        "pool IS NOT NULL AND base_amount > 0 AND quote_amount IS NOT NULL"
    )
    return valid_swaps.selectExpr(
        "* EXCEPT (doc, event_data)",
        "double(quote_amount) / double(base_amount) AS price",
    )


def extract_feed_updates(events: DataFrame, event_name: str) -> DataFrame:
    """Extract valid price feed updates with their ``pool`` and exponent-scaled ``price``."""
    feed_events = events.filter(F.col("event_name") == event_name)
    parsed = with_json(
        feed_events,
        "event_data",
        "struct<pool: variant, price: variant, exponent: variant>",
    )
    fields = F.struct(
        as_string("doc.pool").alias("pool"),
        as_amount("doc.price", digits=19).alias("digits"),
        as_long("doc.exponent").alias("exponent"),
    )
    valid_updates = with_struct_fields(parsed, fields).filter(
        "pool IS NOT NULL AND digits > 0 AND exponent BETWEEN -128 AND 127"
    )
    return valid_updates.selectExpr(
        "* EXCEPT (doc, event_data, digits, exponent)",
        "double(concat(digits, 'E', exponent)) AS price",
    )


def build_candles(
    swaps: DataFrame, interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build OHLC candles with the volume-weighted average price (VWAP) per pool and interval."""
    return swaps.groupBy(
        "pool", period_start("event_time", interval).alias("period_start")
    ).agg(
        F.expr("min_by(price, struct(event_time, event_id)) AS open_price"),
        F.expr("max(price) AS high_price"),
        F.expr("min(price) AS low_price"),
        F.expr("max_by(price, struct(event_time, event_id)) AS close_price"),
        F.expr("double(sum(quote_amount)) / double(sum(base_amount)) AS mean_price"),
        F.expr("sum(base_amount) AS base_volume"),
        F.expr("count(*) AS swaps"),
    )


def with_feed_price(swaps: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each swap with its pool's latest feed update at or before the swap time, with no staleness limit.

    The as-of join is implemented without an actual join, by unioning both inputs and forward-filling the updates.
    """
    timeline = updates.selectExpr(
        "pool",
        "event_time",
        "false AS is_swap",
        "event_id",
        "price",
        "struct(event_id, price) AS feed",
    ).union(swaps.selectExpr("pool", "event_time", "true", "event_id", "price", "NULL"))
    filled = fill_forward(
        timeline, ["pool"], ["event_time", "is_swap", "event_id"], "feed"
    )
    return filled.filter("is_swap").selectExpr(
        "event_id",
        "pool",
        "price AS swap_price",
        "feed.event_id AS feed_event_id",
        "feed.price AS feed_price",
        "price / feed.price AS price_ratio",
    )
