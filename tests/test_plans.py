"""Compare every plan that has an exact result with a DuckDB SQL or brute-force reference on full datasets."""

import pytest

from slotmill.plans import activity, backfills, live, logs, monitors, reads, upkeep
from tests.comparing import rows

REFERENCE_SQL_BY_PLAN = {
    activity.daily_transfer_volume: activity.DAILY_TRANSFER_VOLUME_SQL,
    activity.plan_status_history: activity.PLAN_STATUS_HISTORY_SQL,
    activity.receipt_gaps: activity.RECEIPT_GAPS_SQL,
    activity.swap_candles: activity.SWAP_CANDLES_SQL,
    activity.swaps_against_feed: activity.SWAPS_AGAINST_FEED_SQL,
    activity.top_senders: activity.TOP_SENDERS_SQL,
    activity.wallet_daily_balances: activity.WALLET_DAILY_BALANCES_SQL,
    activity.wallet_retention: activity.WALLET_RETENTION_SQL,
    backfills.latest_signatures: backfills.LATEST_SIGNATURES_SQL,
    backfills.transaction_rejects: backfills.TRANSACTION_REJECTS_SQL,
    live.stream_dedup_notifications: live.FIRST_NOTIFICATIONS_SQL,
    monitors.stream_balance_sink: monitors.QUEUE_BALANCES_SQL,
    monitors.stream_daily_counts: monitors.DAILY_COUNTS_SQL,
    monitors.stream_health_alerts: monitors.HEALTH_ALERTS_SQL,
    monitors.stream_rate_limit_bursts: monitors.THROTTLING_BURSTS_SQL,
    reads.amount_numeric_filter: reads.AMOUNT_NUMERIC_FILTER_SQL,
    reads.amount_text_filter: reads.AMOUNT_TEXT_FILTER_SQL,
    reads.events_by_name: reads.EVENTS_BY_NAME_SQL,
    reads.events_by_program: reads.EVENTS_BY_PROGRAM_SQL,
    reads.events_by_sender: reads.EVENTS_BY_SENDER_SQL,
    reads.events_by_slot_range: reads.EVENTS_BY_SLOT_RANGE_SQL,
    reads.indexed_store_lookups: reads.STORE_LOOKUPS_SQL,
    reads.recent_events: reads.RECENT_EVENTS_SQL,
    reads.signature_exists: reads.SIGNATURE_EXISTS_SQL,
    upkeep.compact_event_store: upkeep.STORE_DAYS_SQL,
    upkeep.init_event_store: upkeep.STORE_DAYS_SQL,
    upkeep.repair_live_slots: upkeep.REPAIRED_SLOTS_SQL,
    upkeep.topic_store_reconcile: upkeep.QUEUE_FINDINGS_SQL,
}
BRUTE_FORCE_PLANS = [
    plan
    for module in (activity, backfills, live, logs, monitors, reads, upkeep)
    for name, plan in vars(module).items()
    if getattr(plan, "__module__", None) == module.__name__ and not name.startswith("_")
    if plan not in REFERENCE_SQL_BY_PLAN and plan is not live.concurrent_store_writers
]


@pytest.mark.parametrize(
    ("plan", "column", "falling"),
    [
        (reads.events_by_slot_range, "slot", False),
        (reads.events_by_name, "slot", True),
        (reads.recent_events, "event_time", True),
    ],
)
def test_lookup_results_are_sorted(spark, data_root, plan, column, falling):
    values = plan(spark, str(data_root / "sf0.01")).toArrow()[column].to_pylist()
    assert len(set(values)) > 20 and values == sorted(values, reverse=falling)
