"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from slotmill.analytics import billing, live_feed, markets, tokens
from slotmill.indexing.transactions import rejects
from tests.comparing import assert_rows_equal
from tests.samples import (
    ALPHA,
    NOON,
    at,
    make_transaction,
    frame,
    make_listing,
    make_notification,
    signature,
    stored,
)

MONDAY = date(2025, 3, 10)
SUNDAY = date(2025, 3, 16)
NEXT_MONDAY = date(2025, 3, 17)
MAX_U64 = 2**64 - 1


def events_of(spark, event_name, *records):
    """Build an events DataFrame from (time, data) pairs, with ids ascending in input order."""
    events = [
        (f"{event_name}{i}", *stored(i, data, event_name, time=time)[1:])
        for i, (time, data) in enumerate(records)
    ]
    return frame(spark, "stored_events", events)


@pytest.fixture
def transfers(spark):
    payments = [
        (0, "a", "b", MAX_U64),
        (0, "a", "a", 1),
        (6, "b", "c", 4),
        (7, "a", "c", 0),
        (7, "a", "c", "-1"),
    ]
    records = [
        (at(days=days), {"from": sender, "to": recipient, "amount": str(amount)})
        for days, sender, recipient, amount in payments
    ]
    return tokens.transfers(events_of(spark, "x_Transfer", *records))


def test_rolling_volume_spans_seven_calendar_days(transfers):
    expected = [
        (MONDAY, 2, 2**64, 1, 2, 2**64),
        (SUNDAY, 1, 4, 1, 1, 2**64 + 4),
        (NEXT_MONDAY, 1, 0, 1, 1, 4),
    ]
    assert_rows_equal(
        tokens.compute_daily_volume(transfers).drop("program_id"), expected
    )


def test_balances_are_cumulative_and_can_be_negative(transfers):
    expected = [
        ("a", MONDAY, 1, 2**64, -MAX_U64),
        ("a", NEXT_MONDAY, 0, 0, -MAX_U64),
        ("b", MONDAY, MAX_U64, 0, MAX_U64),
    ]
    expected += [
        ("b", SUNDAY, 0, 4, MAX_U64 - 4),
        ("c", SUNDAY, 4, 0, 4),
        ("c", NEXT_MONDAY, 0, 0, 4),
    ]
    assert_rows_equal(
        tokens.compute_daily_balances(transfers).drop("program_id"), expected
    )


def test_top_senders_exclude_self_transfers(transfers):
    expected = [(1, "a", MAX_U64, 2, 2, 1.0), (2, "b", 4, 1, 1, 4 / (MAX_U64 + 4))]
    assert_rows_equal(tokens.get_top_senders(transfers).drop("program_id"), expected)


def test_cohorts_start_on_mondays(transfers):
    assert_rows_equal(
        tokens.compute_weekly_retention(transfers),
        [(ALPHA, MONDAY, 0, 2, 1.0), (ALPHA, MONDAY, 1, 1, 0.5)],
    )


def test_candles_and_feed_prices(spark):
    def make_swap(base, quote):
        return {"pool": "p", "base_amount": str(base), "quote_amount": str(quote)}

    trades = [
        (NOON, make_swap(1, 2)),
        (NOON, make_swap(1, 8)),
        (at(minutes=59), make_swap(2, 2)),
        (at(minutes=59), make_swap(0, 9)),
    ]
    swaps_df = markets.extract_swaps(events_of(spark, "x_SwapExecuted", *trades))
    assert_rows_equal(
        markets.build_candles(swaps_df), [("p", NOON, 2.0, 8.0, 1.0, 1.0, 3.0, 4, 3)]
    )
    prices = [
        (at(minutes=m), {"pool": "p", "price": p, "exponent": -1})
        for m, p in ((59, "9"), (59, "5"), (60, "7"))
    ]
    enriched_df = markets.with_feed_price(
        swaps_df,
        markets.extract_feed_updates(events_of(spark, "feed", *prices), "feed"),
    )
    expected = [
        (2.0, None, None, None),
        (8.0, None, None, None),
        (1.0, "feed1", 0.5, 2.0),
    ]
    assert_rows_equal(
        enriched_df.drop("pool"),
        [(f"x_SwapExecuted{i}", *row) for i, row in enumerate(expected)],
    )


def test_plan_status_history_and_consecutive_receipt_ranges(spark):
    statuses = [(0, "On"), (1, "On"), (2, "Off"), (2, "On")]
    changes_df = events_of(
        spark,
        "e",
        *[
            (at(hours=h), {"plan": "p", "status": {"variant": status}})
            for h, status in statuses
        ],
    )
    changed_at = at(hours=2)
    expected = [
        (1, "On", NOON, changed_at, False, 2),
        (2, "Off", changed_at, changed_at, False, 1),
        (3, "On", changed_at, None, True, 1),
    ]
    assert_rows_equal(
        billing.build_status_history(changes_df, "e").drop("plan_id"), expected
    )
    receipts_df = events_of(
        spark,
        "e",
        *[(NOON, {"plan": "p", "receipt_no": n}) for n in (3, 2, 3, 7, "4", -1)],
    )
    assert_rows_equal(
        billing.find_consecutive_receipt_ranges(receipts_df, "e"),
        [("p", 2, 3, None), ("p", 7, 7, 3)],
    )


def test_live_feed_coverage_gaps_and_delivery_lag(spark):
    slots = {"a": 1, "b": 5, "c": 5, "heard": 6, "d": 6, "e": 9}
    listings_df = frame(
        spark,
        "signature_listings",
        [make_listing(ALPHA, label, slot) for label, slot in slots.items()] * 2,
    )
    arrivals = [("heard", 9), ("heard", 2), ("early", -1)]
    notifications = [
        make_notification(i, label, [], at(seconds=lag))
        for i, (label, lag) in enumerate(arrivals)
    ]
    notifications_df = frame(spark, "log_notifications", notifications)
    assert_rows_equal(
        live_feed.find_coverage_gaps(listings_df, notifications_df),
        [(1, 5, 2, 3), (9, 9, 1, 1)],
    )
    transactions = [
        make_transaction(i, label, [])
        for i, label in enumerate(["heard", "heard", "early", "a"])
    ]
    lag_df = live_feed.compute_delivery_lag(
        frame(spark, "chain_transactions", transactions), notifications_df
    )
    assert_rows_equal(lag_df, [(NOON, 3, 2, -1_000_000, 2_000_000, 2_000_000)])
