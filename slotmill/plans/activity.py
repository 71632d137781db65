"""Token, market, billing and wallet analytics over the indexed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill.analytics import billing, markets, tokens, wallets
from slotmill.plans.shared import EVENTS_CTE, TRANSFERS_CTE, WATCHED_WALLET
from slotmill.sources.tables import Dataset

FEED_UPDATE = "feeds_PriceUpdated"
PLAN_CHANGED = "billing_PlanChanged"
INVOICE_PAID = "billing_InvoicePaid"

_SWAPS_CTE = f"""{EVENTS_CTE}, swaps AS (
    SELECT event_id, event_time, doc->>'pool' AS pool, try_cast(doc->>'base_amount' AS HUGEINT) AS base,
           try_cast(doc->>'quote_amount' AS HUGEINT) AS quote, quote / base AS price
    FROM stored
    WHERE ends_with(event_name, '_SwapExecuted')
      AND json_type(doc, ['$.pool', '$.base_amount', '$.quote_amount']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
      AND regexp_full_match(doc->>'base_amount', '[0-9]{{1,20}}') AND base > 0
      AND regexp_full_match(doc->>'quote_amount', '[0-9]{{1,20}}'))"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("stored_events")


def _load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.transfers(_events(spark, folder))


def daily_transfer_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume, active wallets and rolling 7-day volume per token."""
    return tokens.compute_daily_volume(_load_transfers(spark, folder))


DAILY_TRANSFER_VOLUME_SQL = f"""
WITH {TRANSFERS_CTE}, days AS (
    SELECT program_id, event_time::DATE AS event_date, count(*) AS transfers, sum(amount) AS volume,
           count(DISTINCT sender) AS senders, count(DISTINCT receiver) AS receivers
    FROM transfers GROUP BY ALL)
SELECT *, (SELECT sum(volume) FROM days AS past WHERE past.program_id = days.program_id
           AND past.event_date BETWEEN days.event_date - 6 AND days.event_date) AS volume_7d
FROM days"""


def wallet_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's end-of-day balance per token."""
    return tokens.compute_daily_balances(_load_transfers(spark, folder))


WALLET_DAILY_BALANCES_SQL = f"""
WITH {TRANSFERS_CTE}, days AS (
    SELECT program_id, wallet, event_time::DATE AS event_date,
           sum(if(wallet = receiver, amount, 0)) AS received, sum(if(wallet = sender, amount, 0)) AS sent
    FROM (SELECT *, unnest(list_distinct([sender, receiver])) AS wallet FROM transfers) GROUP BY ALL)
SELECT *, sum(received - sent) OVER (PARTITION BY program_id, wallet ORDER BY event_date) AS balance FROM days"""


def top_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten senders of each token by volume."""
    return tokens.get_top_senders(_load_transfers(spark, folder), limit=10)


TOP_SENDERS_SQL = f"""
WITH {TRANSFERS_CTE}, senders AS (
    SELECT program_id, sender, sum(amount) AS volume, count(*) AS transfers, count(DISTINCT receiver) AS receivers
    FROM transfers WHERE sender != receiver GROUP BY ALL)
SELECT program_id, row_number() OVER (PARTITION BY program_id ORDER BY volume DESC, sender)::INT AS place,
       sender, volume, transfers, receivers,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY program_id), 0)::DOUBLE AS share
FROM senders QUALIFY place <= 10"""


def wallet_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention for each token's senders."""
    return tokens.compute_weekly_retention(_load_transfers(spark, folder))


WALLET_RETENTION_SQL = f"""
WITH {TRANSFERS_CTE},
active AS (SELECT DISTINCT program_id, sender, date_trunc('week', event_time)::DATE AS week FROM transfers),
cohorts AS (SELECT program_id, sender, min(week) AS cohort_week FROM active GROUP BY ALL),
sizes AS (SELECT program_id, cohort_week, count(*) AS members FROM cohorts GROUP BY ALL)
SELECT program_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS wallets,
       count(*) / max(members) AS retention
FROM active JOIN cohorts USING (program_id, sender) JOIN sizes USING (program_id, cohort_week) GROUP BY ALL"""


def swap_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly OHLC price candles per pool."""
    return markets.build_candles(
        markets.extract_swaps(_events(spark, folder))
    ).withColumnRenamed("period_start", "hour_start")


SWAP_CANDLES_SQL = f"""
WITH {_SWAPS_CTE}
SELECT pool, date_trunc('hour', event_time) AS hour_start, first(price ORDER BY event_time, event_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY event_time, event_id) AS close_price,
       sum(quote) / sum(base) AS mean_price, sum(base)::DECIMAL(38,0) AS base_volume, count(*) AS swaps
FROM swaps GROUP BY ALL"""


def swaps_against_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each swap's price with its pool's latest feed price at the time of the swap (as-of join)."""
    events = _events(spark, folder)
    return markets.with_feed_price(
        markets.extract_swaps(events), markets.extract_feed_updates(events, FEED_UPDATE)
    )


SWAPS_AGAINST_FEED_SQL = f"""
WITH {_SWAPS_CTE}, updates AS (
    SELECT event_id, event_time, doc->>'pool' AS pool,
           try_cast(doc->>'price' AS DOUBLE) * 10 ** try_cast(doc->>'exponent' AS TINYINT) AS price
    FROM stored
    WHERE event_name = '{FEED_UPDATE}' AND json_type(doc, ['$.pool', '$.price']) = ['VARCHAR', 'VARCHAR']
      AND json_type(doc->'exponent') IN ('BIGINT', 'UBIGINT')
      AND regexp_full_match(doc->>'price', '[0-9]{{1,19}}') AND price > 0
    QUALIFY event_id = max(event_id) OVER (PARTITION BY pool, event_time))
SELECT swaps.event_id, swaps.pool, swaps.price AS swap_price, updates.event_id AS feed_event_id,
       updates.price AS feed_price, swaps.price / updates.price AS price_ratio
FROM swaps ASOF LEFT JOIN updates ON swaps.pool = updates.pool AND swaps.event_time >= updates.event_time"""


def plan_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each billing plan's status history with validity periods (SCD Type 2)."""
    return billing.build_status_history(_events(spark, folder), PLAN_CHANGED)


PLAN_STATUS_HISTORY_SQL = f"""
WITH {EVENTS_CTE}, changes AS (
    SELECT doc->>'plan' AS plan_id, doc->>'$.status.variant' AS status, event_time, event_id,
           status IS DISTINCT FROM lag(status) OVER (PARTITION BY plan_id ORDER BY event_time, event_id) AS opens
    FROM stored
    WHERE event_name = '{PLAN_CHANGED}' AND json_type(doc, ['$.plan', '$.status.variant']) = ['VARCHAR', 'VARCHAR']),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY plan_id ORDER BY event_time, event_id)::INT AS period_no FROM changes)
SELECT plan_id, period_no, status, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY plan_id ORDER BY period_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS events
FROM numbered GROUP BY plan_id, period_no, status"""


def receipt_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each billing plan's ranges of consecutive receipts. Gaps indicate missing payment events."""
    return billing.find_consecutive_receipt_ranges(_events(spark, folder), INVOICE_PAID)


RECEIPT_GAPS_SQL = f"""
WITH {EVENTS_CTE}, receipts AS (
    SELECT DISTINCT doc->>'plan' AS plan_id, try_cast(doc->>'receipt_no' AS UINTEGER)::BIGINT AS receipt_no
    FROM stored
    WHERE event_name = '{INVOICE_PAID}' AND json_type(doc, ['$.plan', '$.receipt_no']) = ['VARCHAR', 'UBIGINT']
      AND receipt_no IS NOT NULL),
numbered AS (SELECT *, receipt_no - row_number() OVER (PARTITION BY plan_id ORDER BY receipt_no) AS run FROM receipts)
SELECT plan_id, min(receipt_no) AS first_receipt, max(receipt_no) AS last_receipt,
       run - lag(run) OVER (PARTITION BY plan_id ORDER BY run) AS missing_before
FROM numbered GROUP BY plan_id, run"""


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group wallets into the connected components of the transfer graph."""
    return wallets.cluster_wallets(_load_transfers(spark, folder))


def wallet_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wallet's PageRank in the transfer graph."""
    return wallets.compute_pagerank(
        _load_transfers(spark, folder), iterations=20, damping=0.85
    )


def fund_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Find the wallets that the watched wallet's funds could have reached through any number of later transfers."""
    return wallets.trace_funds(_load_transfers(spark, folder), WATCHED_WALLET)
