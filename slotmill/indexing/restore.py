"""Recovery of transactions that were published to the queue but never stored, for example after failed inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.base58 import is_signature
from slotmill.functions.fallbacks import with_fallback_parts
from slotmill.functions.ids import event_id
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import prefilter_by_keys, skew_join
from slotmill.operators.ordered import number_rows
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.store import RESTORED, EventStore
from slotmill.sinks.table import Table, in_turn
from slotmill.sources.schemas import TOPIC_MESSAGES
from slotmill.sources.topics import parse_records

_MESSAGE_KEYS = ["topic", "partition_no", "record_offset"]
_MESSAGE_ORDER = ["appended_at", *_MESSAGE_KEYS]


@in_turn
def restore_from_queue(store: EventStore, messages: DataFrame, quarantine: str) -> int:
    """Insert the events of transactions that have no rows in the store, and return the inserted count.

    Messages have no ordinal, so each transaction's messages are deduplicated by program, event name and content, then
    numbered in publish order. Events get slot 0 and their publish time. Invalid messages are quarantined with a
    ``reason``. The job is idempotent and never modifies existing rows.
    """
    is_incomplete = "program_id IS NULL OR event_name IS NULL OR startswith(event_data, '{') IS NOT TRUE"
    reject_reason = (
        F.when(F.expr("status = 'malformed'"), "malformed")
        .when(~is_signature("signature"), "invalid_signature")
        .when(F.expr(is_incomplete), "incomplete")
    )
    with temporary_folder(store.spark, "restore") as staging_dir:
        validated = parse_records(messages).withColumn("reason", reject_reason)
        validated = materialize(
            validated.withColumn(
                "record_value", F.expr("nvl2(reason, record_value, NULL)")
            ),
            staging_dir,
        )
        quarantine_table = Table(
            store.spark, quarantine, f"{TOPIC_MESSAGES}, reason string", _MESSAGE_KEYS
        ).create()
        quarantine_table.insert(
            first_per_key(
                validated.filter("reason IS NOT NULL"), _MESSAGE_KEYS, ["appended_at"]
            )
        )

        valid_messages = with_fallback_parts(validated.filter("reason IS NULL"))
        content_hash = F.expr(
            "sha2(coalesce(concat('hex:', fallback_hex), event_data), 256)"
        )
        dedup_keys = ["signature", "program_id", "event_name", "content"]
        events = materialize(
            first_per_key(
                valid_messages.withColumn("content", content_hash),
                dedup_keys,
                _MESSAGE_ORDER,
            ),
            staging_dir,
        )
        stored_signatures = prefilter_by_keys(
            store.read().select("signature"), events, ["signature"]
        ).distinct()
        missing_events = number_rows(
            skew_join(events, stored_signatures, ["signature"], "left_anti"),
            ["signature"],
            _MESSAGE_ORDER,
            staging_dir,
        )
        restored_events = missing_events.selectExpr(
            "*", "0L AS slot", "appended_at AS event_time", f"'{RESTORED}' AS origin"
        )
        return store.insert(
            restored_events.withColumn("event_id", event_id(ordinal="position - 1"))
        )
