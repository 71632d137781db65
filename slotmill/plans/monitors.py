"""Streaming queries that consume topics or maintain running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill.indexing.numbering import match_live_events
from slotmill.plans.shared import EVENTS_CTE, build_feed, new_schedule
from slotmill.session import scratch_folder
from slotmill.sources.tables import Dataset
from slotmill.streaming.consumers import TopicLanding, WalletBalances, start_transfers
from slotmill.streaming.feed import Feed
from slotmill.streaming.monitors import (
    DailyCounts,
    EventRates,
    HealthAlerts,
    ThrottlingBursts,
)


def _topic_messages_feed(data: Dataset) -> Feed:
    return build_feed(data, "topic_messages", "unix_micros(appended_at)")


def topic_consume(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid topic events and quarantine invalid records across a restart, and return each message's outcome."""
    data = Dataset(spark, folder)
    work_dir = scratch_folder(spark, "consumer")
    landing = TopicLanding.at(spark, f"{work_dir}/events", f"{work_dir}/quarantine")
    schedule = new_schedule(data)
    for max_batches in (1, None):
        _topic_messages_feed(data).start(
            landing.land_batch, schedule, max_batches
        ).awaitTermination()
    return landing.outcomes()


def stream_balance_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain wallet balances from transfer messages across a restart, and return the balances."""
    data = Dataset(spark, folder)
    balances = WalletBalances(spark, scratch_folder(spark, "balances"))
    schedule = new_schedule(data, "topic_messages")
    for messages in _topic_messages_feed(data).streams(schedule):
        start_transfers(messages, balances.apply, schedule).awaitTermination()
    return balances.read()


QUEUE_BALANCES_SQL = """
WITH records AS (SELECT try_cast(record_value AS JSON) AS doc FROM topic_messages),
transfers AS (
    SELECT DISTINCT doc->>'signature' AS signature, doc->>'program_id' AS program_id, doc->>'$.data.from' AS sender,
           doc->>'$.data.to' AS receiver, try_cast(doc->>'$.data.amount' AS DECIMAL(38,0)) AS amount
    FROM records
    WHERE ends_with(doc->>'event_name', '_Transfer') AND regexp_full_match(doc->>'$.data.amount', '[0-9]{1,20}')
      AND json_type(doc, ['$.signature', '$.program_id', '$.data.from', '$.data.to', '$.data.amount'])
          = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']),
legs AS (SELECT *, unnest(list_distinct([sender, receiver])) AS wallet FROM transfers)
SELECT program_id, wallet, sum(if(wallet = receiver, amount, 0) - if(wallet = sender, amount, 0)) AS balance,
       count(*) AS transfers
FROM legs GROUP BY ALL"""


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain counts per day and event name from a stream of stored events."""
    data = Dataset(spark, folder)
    counts = DailyCounts(spark, scratch_folder(spark, "daily-counts"))
    counts.start(
        data.stream("stored_events"), new_schedule(data, "stored_events")
    ).awaitTermination()
    return counts.read()


DAILY_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('day', event_time)::TIMESTAMP AS day_start, event_name, count(*) AS events,
       count(*) FILTER (slot = 0) AS live_events,
       count(*) FILTER (json_type(doc->'hex') = 'VARCHAR' AND json_type(doc->'decode_error') = 'VARCHAR') AS fallbacks
FROM stored GROUP BY ALL"""


def stream_event_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute event rates directly from the live feed over one-hour windows that slide every 30 minutes."""
    data = Dataset(spark, folder)
    rates = EventRates(spark, scratch_folder(spark, "event-rates"))
    events = match_live_events(data.stream("log_notifications"), data.catalog().valid())
    rates.start(events, new_schedule(data, "log_notifications")).awaitTermination()
    return rates.read()


def stream_health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the operations log and return the hours in which a run's health status changed."""
    data = Dataset(spark, folder)
    monitor = HealthAlerts(spark, scratch_folder(spark, "health-alerts"))
    monitor.start(
        data.stream("indexer_ops"), new_schedule(data, "indexer_ops")
    ).awaitTermination()
    return monitor.alerts()


HEALTH_ALERTS_SQL = """
WITH ops AS (SELECT DISTINCT *, date_trunc('hour', timezone('UTC', op_time)) AS hour_start FROM indexer_ops),
counted AS (
    SELECT DISTINCT run_id, hour_start,
           count(*) FILTER (kind = 'ws_reconnect') OVER so_far AS reconnections,
           count(*) FILTER (kind = 'rpc_call') OVER so_far AS rpc_calls,
           count(*) FILTER (kind = 'rpc_call' AND failed) OVER so_far AS rpc_failures
    FROM ops WINDOW so_far AS (PARTITION BY run_id ORDER BY hour_start)),
rated AS (
    SELECT *, CASE WHEN reconnections > 20 THEN 'unhealthy'
                   WHEN reconnections > 10 OR 2 * rpc_failures > rpc_calls THEN 'degraded' ELSE 'healthy' END AS status
    FROM counted)
SELECT run_id, hour_start, lag(status, 1, 'healthy') OVER (PARTITION BY run_id ORDER BY hour_start) AS previous_status,
       status, reconnections, rpc_calls, rpc_failures
FROM rated QUALIFY status != previous_status"""


def stream_rate_limit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the operations log and return the periods in which the RPC node throttled a run."""
    data = Dataset(spark, folder)
    monitor = ThrottlingBursts(spark, scratch_folder(spark, "throttling"))
    monitor.start(
        data.stream("indexer_ops"), new_schedule(data, "indexer_ops")
    ).awaitTermination()
    return monitor.bursts()


THROTTLING_BURSTS_SQL = """
WITH hits AS (
    SELECT DISTINCT op_id, run_id, timezone('UTC', op_time) AS op_time FROM indexer_ops
    WHERE kind = 'rpc_call' AND failed AND regexp_matches(lower(error_text), 'rate limit|429|too many requests')),
marked AS (
    SELECT *, coalesce(op_time >= lag(op_time) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM hits WINDOW in_order AS (PARTITION BY run_id ORDER BY op_time, op_id)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY run_id ORDER BY op_time, op_id) AS burst FROM marked)
SELECT run_id, min(op_time) AS first_hit, max(op_time) AS last_hit, count(*) AS hits
FROM numbered GROUP BY run_id, burst"""
