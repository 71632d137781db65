"""Token activity from stored transfer events. Each program represents one token, and all sums are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import as_amount, as_string, with_payload
from slotmill.functions.times import utc_day
from slotmill.operators.evaluation import with_struct_fields
from slotmill.operators.ranking import top_per_group

TRANSFER_SUFFIX = "_Transfer"
TRANSFER_DATA_SCHEMA = "struct<from: variant, to: variant, amount: variant>"


def transfer_columns(payload_col: str) -> list[Column]:
    """Extract ``sender``, ``receiver`` and ``amount`` from a ``TRANSFER_DATA_SCHEMA`` column; null if invalid."""
    return [
        as_string(f"{payload_col}.from").alias("sender"),
        as_string(f"{payload_col}.to").alias("receiver"),
        as_amount(f"{payload_col}.amount").alias("amount"),
    ]


def transfers(events: DataFrame) -> DataFrame:
    """Extract transfers with ``sender``, ``receiver`` and ``amount``, excluding fallback records."""
    parsed = with_payload(
        events.filter(f"endswith(event_name, '{TRANSFER_SUFFIX}')"),
        TRANSFER_DATA_SCHEMA,
    )
    extracted = with_struct_fields(parsed, F.struct(*transfer_columns("doc"))).drop(
        "doc", "event_data"
    )
    return extracted.dropna(subset=["sender", "receiver", "amount"])


def compute_daily_volume(transfers: DataFrame) -> DataFrame:
    """Compute transfer count, volume, active wallets and rolling 7-day volume per token and UTC day."""
    daily_totals = transfers.groupBy(
        "program_id", utc_day("event_time").alias("event_date")
    ).agg(
        F.expr("count(*) AS transfers"),
        F.expr("sum(amount) AS volume"),
        F.expr("count(DISTINCT sender) AS senders"),
        F.expr("count(DISTINCT receiver) AS receivers"),
    )
    window_7d = "PARTITION BY program_id ORDER BY unix_date(event_date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_totals.selectExpr("*", f"sum(volume) OVER ({window_7d}) AS volume_7d")


def compute_daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute closing balances per wallet, token and active day. The window runs over daily aggregates."""
    legs = transfers.select(
        "program_id",
        utc_day("event_time").alias("event_date"),
        F.expr("stack(2, sender, true, receiver, false) AS (wallet, pays)"),
        "amount",
    )
    daily_totals = legs.groupBy("program_id", "wallet", "event_date").agg(
        F.expr("sum(if(pays, 0, amount)) AS received"),
        F.expr("sum(if(pays, amount, 0)) AS sent"),
    )
    return daily_totals.selectExpr(
        "*",
        "sum(received - sent) OVER (PARTITION BY program_id, wallet ORDER BY event_date) AS balance",
    )


def get_top_senders(transfers: DataFrame, limit: int = 10) -> DataFrame:
    """Return each token's top senders by volume and their share of the total, excluding self-transfers.

    Grouping sets add a per-token total row that ranks first, so totals and top senders are computed in one pass.
    """
    pair_totals = (
        transfers.filter("sender != receiver")
        .groupBy("program_id", "sender", "receiver")
        .agg(F.expr("sum(amount) AS volume"), F.expr("count(*) AS transfers"))
    )
    senders = pair_totals.groupingSets(
        [["program_id", "sender"], ["program_id"]], "program_id", "sender"
    ).agg(
        F.expr("sum(volume) AS volume"),
        F.expr("sum(transfers) AS transfers"),
        F.expr("count(*) AS receivers"),
    )
    top_senders = top_per_group(
        senders,
        ["program_id"],
        [F.desc("volume"), F.asc_nulls_first("sender")],
        limit + 1,
        "sender",
    )
    share_sql = (
        "try_divide(double(volume), double(max(volume) OVER (PARTITION BY program_id)))"
    )
    columns = (
        "program_id",
        "place - 1 AS place",
        "sender",
        "volume",
        "transfers",
        "receivers",
        f"{share_sql} AS share",
    )
    return top_senders.selectExpr(*columns).filter("place > 0")


def compute_weekly_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly sender retention per token, with cohorts defined by the week a wallet first sent it."""
    activity = transfers.select(
        "program_id", "sender", utc_day("event_time").alias("day")
    )
    wallets = activity.groupBy("program_id", "sender").agg(
        F.expr("collect_set(date_sub(day, weekday(day))) AS weeks")
    )
    active_weeks = wallets.selectExpr(
        "program_id", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
    )
    weeks_later = F.expr(
        "cast(datediff(week, cohort_week) div 7 AS int) AS weeks_later"
    )
    cohorts = active_weeks.groupBy("program_id", "cohort_week", weeks_later).agg(
        F.expr("count(*) AS wallets")
    )
    return cohorts.selectExpr(
        "*",
        "wallets / max(wallets) OVER (PARTITION BY program_id, cohort_week) AS retention",
    )
