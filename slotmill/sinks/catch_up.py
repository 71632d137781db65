"""Publish stored events that never reached the queue's consumers: backfilled history and failed sends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.fallbacks import with_fallback_parts
from slotmill.functions.json_values import (
    is_object_sql,
    canonicalize_variant,
    with_json,
)
from slotmill.functions.times import timestamp_literal
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import skew_join
from slotmill.operators.ordered import number_rows
from slotmill.sinks.table import Table, in_turn
from slotmill.sinks.topics import to_records
from slotmill.sources.schemas import STORED_EVENTS, TOPIC_MESSAGES
from slotmill.sources.topics import parse_records

_EVENT_MATCH_KEYS = ["signature", "program_id", "event_name"]
_COPIES_PER_CHUNK = 10_000


class QueueTable(Table):
    """A queue stored as a table of messages and their offsets, partitioned by topic."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            TOPIC_MESSAGES,
            ["topic", "partition_no", "record_offset"],
            ["topic"],
        )

    def load(self, messages: DataFrame) -> int:
        """Deduplicate and insert the messages from a topic dump."""
        return self.insert(messages.dropDuplicates(self.keys))

    @in_turn
    def send(self, records: DataFrame, sent_at: datetime) -> int:
        """Append ``(topic, key, value)`` records to partition 0 of their topics, continuing from the last offset."""
        last_offsets = (
            self.read()
            .filter("partition_no = 0")
            .groupBy("topic")
            .agg(F.expr("max(record_offset) AS last"))
        )
        numbered = number_rows(
            records.withColumn("tie", F.expr("xxhash64(*)")), ["topic"], ["tie"]
        )
        messages = skew_join(numbered, last_offsets, ["topic"], "left").select(
            "topic",
            F.expr("0L AS partition_no"),
            F.expr("coalesce(last, -1) + position AS record_offset"),
            timestamp_literal(sent_at).alias("appended_at"),
            F.expr("key AS record_key"),
            F.expr("value AS record_value"),
        )
        return self.append(messages)


@in_turn
def publish_unsent(
    queue: QueueTable, events: DataFrame, quarantine: str, sent_at: datetime
) -> int:
    """Idempotently publish stored events missing from the queue, and return the number sent.

    Messages have no event id, so counts are compared per signature, program, name and payload. Both indexers may
    have stored the same event, so the expected count is the larger of the live and backfilled row counts. Rows whose
    payload is not a JSON object are quarantined.
    """
    spark = queue.spark
    with temporary_folder(spark, "catch-up") as temp_dir:
        parsed = with_json(events, "event_data").withColumn(
            "doc", F.expr(f"if({is_object_sql('doc')}, doc, NULL)")
        )
        reason = F.expr("if(doc IS NULL, 'not_an_object', NULL)")
        payload = F.coalesce(canonicalize_variant("doc", "event_data"), "event_data")
        validated = materialize(
            parsed.withColumns({"reason": reason, "event_data": payload}).drop("doc"),
            temp_dir,
        )
        quarantine_table = Table(
            spark, quarantine, f"{STORED_EVENTS}, reason string", keys=["event_id"]
        )
        quarantine_table.insert(validated.filter("reason IS NOT NULL"))

        sent = materialize(
            parse_records(queue.read()).select(*_EVENT_MATCH_KEYS, "event_data"),
            temp_dir,
        )
        combined = validated.filter("reason IS NULL").unionByName(
            sent.dropna(), allowMissingColumns=True
        )
        counts = (
            with_fallback_parts(combined)
            .groupBy(*_EVENT_MATCH_KEYS, F.coalesce("fallback_hex", "event_data"))
            .agg(
                F.expr(
                    "greatest(count_if(slot = 0), count_if(slot != 0)) - count_if(event_id IS NULL) AS missing"
                ),
                F.expr("min_by(event_data, event_id) AS event_data"),
            )
        )
        # Explode the missing copies in bounded chunks so that large groups are distributed across tasks.
        chunks = counts.filter("missing > 0").selectExpr(
            "*", f"explode(sequence(1, missing, {_COPIES_PER_CHUNK})) AS first"
        )
        copies_expr = f"explode(sequence(first, least(missing, first + {_COPIES_PER_CHUNK - 1}))) AS copy"
        unsent = chunks.repartition("signature", "first").selectExpr(
            *_EVENT_MATCH_KEYS, "event_data", copies_expr
        )
        records = to_records(
            unsent.withColumn("event_time", timestamp_literal(sent_at))
        ).select("topic", "key", "value", "copy")
        return queue.send(materialize(records, temp_dir), sent_at)
