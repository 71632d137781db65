"""Common queries over stored events."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.analytics import lookups, payloads
from slotmill.indexing.maintenance import repair_live_slots
from slotmill.operators.ranking import first_per_key
from slotmill.plans.shared import (
    EVENTS_CTE,
    EXCHANGE_PROGRAM,
    WATCHED_WALLET,
    copy_event_store,
    new_store,
)
from slotmill.sources.schemas import EVENT_COLUMNS
from slotmill.sources.tables import Dataset

FIRST_SLOT, LAST_SLOT = 411_000_000, 412_000_000
TOKEN_TRANSFER = "amber_Transfer"
RECENT_SLOTS = 415_500_000, 416_000_000
RECENT_TIMES = datetime(2025, 3, 26, 12, tzinfo=timezone.utc), datetime(
    2025, 3, 28, tzinfo=timezone.utc
)
PAYLOAD_PATTERNS = (
    {"status": {"refund": None}},
    {"fee_bps": 30, "side": {"variant": "Buy"}},
    {"route": [[1, 0]]},
    {"amount": "0"},
    {"amount": 0},
)

_STORED_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * EXCLUDE (doc) FROM stored"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("stored_events")


def events_by_slot_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events in a range of one million slots, oldest first."""
    return lookups.by_slot_range(_events(spark, folder), FIRST_SLOT, LAST_SLOT)


EVENTS_BY_SLOT_RANGE_SQL = f"{_STORED_EVENTS_SQL} WHERE slot BETWEEN {FIRST_SLOT} AND {LAST_SLOT} ORDER BY slot, event_id"


def events_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return one token's transfer events, newest first."""
    return lookups.by_name(_events(spark, folder), TOKEN_TRANSFER)


EVENTS_BY_NAME_SQL = f"{_STORED_EVENTS_SQL} WHERE event_name = '{TOKEN_TRANSFER}' ORDER BY slot DESC, event_id"


def events_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exchange program's 10 latest events."""
    return lookups.get_latest_program_events(
        _events(spark, folder), EXCHANGE_PROGRAM, limit=10
    )


EVENTS_BY_PROGRAM_SQL = f"{_STORED_EVENTS_SQL} WHERE program_id = '{EXCHANGE_PROGRAM}' ORDER BY slot DESC, event_id LIMIT 10"


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recent events."""
    return lookups.most_recent(_events(spark, folder), limit=100)


RECENT_EVENTS_SQL = f"{_STORED_EVENTS_SQL} ORDER BY event_time DESC, event_id LIMIT 100"


def signature_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each listed signature has any stored events."""
    data = Dataset(spark, folder)
    return lookups.count_stored_events(
        data.read("signature_listings"), data.read("stored_events")
    )


SIGNATURE_EXISTS_SQL = """
SELECT signature, count(event_id) > 0 AS is_stored, count(event_id) AS event_count
FROM (SELECT DISTINCT signature FROM signature_listings) LEFT JOIN stored_events USING (signature) GROUP BY ALL"""


def amount_text_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return one token's transfers whose amount is lexicographically greater than ``'1000'``."""
    transfers = _events(spark, folder).filter(f"event_name = '{TOKEN_TRANSFER}'")
    filtered = payloads.with_field_text(transfers, "amount", "amount_text").filter(
        "amount_text > '1000'"
    )
    return filtered.select("event_id", "slot", "signature", "amount_text")


AMOUNT_TEXT_FILTER_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, slot, signature, doc->>'amount' AS amount_text FROM stored
WHERE event_name = '{TOKEN_TRANSFER}' AND json_type(doc->'amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
  AND amount_text > '1000'"""


def amount_numeric_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return one token's transfers of more than 1,000 units."""
    transfers = _events(spark, folder).filter(f"event_name = '{TOKEN_TRANSFER}'")
    filtered = payloads.with_field_number(transfers, "amount", "amount").filter(
        "amount > 1000"
    )
    return filtered.select("event_id", "slot", "signature", "amount")


AMOUNT_NUMERIC_FILTER_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, slot, signature, try_cast(doc->>'amount' AS DECIMAL(20,0)) AS amount FROM stored
WHERE event_name = '{TOKEN_TRANSFER}' AND regexp_full_match(doc->>'amount', '[0-9]{{1,20}}') AND amount > 1000"""


def events_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose sender is the watched wallet, regardless of event name."""
    return payloads.where_field_equals(_events(spark, folder), "from", WATCHED_WALLET)


EVENTS_BY_SENDER_SQL = f"{_STORED_EVENTS_SQL} WHERE (doc->>'from') = '{WATCHED_WALLET}'"


def indexed_store_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Load a store in two batches, repair the slots of live events, and look up events by signature, slot and time."""
    data = Dataset(spark, folder)
    store = new_store(data)
    listings = data.read("signature_listings")
    for batch_filter in ("slot = 0", "slot != 0"):
        store.load(data.read("stored_events").filter(batch_filter))
    repair_live_slots(
        store, listings.withColumn("block_time", F.lit(None).cast("bigint"))
    )
    oldest, newest = (
        first_per_key(listings, ["program_id"], [order("slot"), "signature"])
        for order in (F.asc, F.desc)
    )
    results = {
        "signature": store.by_signatures(oldest.union(newest)),
        "slots": store.by_slot_range(*RECENT_SLOTS),
        "slot_zero": store.by_slot_range(0, 0),
        "time": store.by_time_range(*RECENT_TIMES),
    }
    labelled_results = (
        events.selectExpr(f"'{name}' AS lookup", *EVENT_COLUMNS)
        for name, events in results.items()
    )
    return reduce(DataFrame.union, labelled_results)


STORE_LOOKUPS_SQL = f"""
WITH {EVENTS_CTE}, listed AS (SELECT signature AS listed, max(slot) AS highest FROM signature_listings GROUP BY ALL),
store AS (
    SELECT stored.* EXCLUDE (doc) REPLACE (coalesce(highest, slot) AS slot)
    FROM stored LEFT JOIN listed ON if(slot = 0, signature, NULL) = listed),
asked AS (
    SELECT unnest([first(signature ORDER BY slot, signature), first(signature ORDER BY slot DESC, signature)])
    FROM signature_listings GROUP BY program_id)
SELECT 'signature' AS lookup, * FROM store WHERE signature IN (FROM asked)
UNION ALL SELECT 'slots', * FROM store WHERE slot BETWEEN {RECENT_SLOTS[0]} AND {RECENT_SLOTS[1]}
UNION ALL SELECT 'slot_zero', * FROM store WHERE slot = 0
UNION ALL SELECT 'time', * FROM store
WHERE event_time >= '{RECENT_TIMES[0]:%F %T}' AND event_time < '{RECENT_TIMES[1]:%F %T}'"""


def parsed_payload_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each of five JSON fragments, return the stored events whose parsed payload contains it."""
    events = copy_event_store(Dataset(spark, folder)).read(parsed=True)
    matches = (
        payloads.where_contains(events, pattern).selectExpr(
            f"{pattern_no} AS pattern_no", *EVENT_COLUMNS
        )
        for pattern_no, pattern in enumerate(PAYLOAD_PATTERNS, 1)
    )
    return reduce(DataFrame.union, matches)


def address_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events whose payload contains the watched wallet in any field, at any depth."""
    matches = payloads.find_events_with_value(_events(spark, folder), WATCHED_WALLET)
    return matches.select("event_id", "event_name", "event_time", "paths")


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payload fields observed per event name, with their types and when they were first seen."""
    return payloads.profile_fields(_events(spark, folder))
