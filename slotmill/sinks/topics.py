"""Event queue producers: one topic per event name, keyed by signature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.functions.json_values import json_document
from slotmill.functions.times import to_rfc3339
from slotmill.sinks.table import Table


def to_records(events: DataFrame) -> DataFrame:
    """Add ``topic``, ``key`` and ``value``. Event time is used as the send time so that replays are deterministic."""
    envelope = F.struct(
        "event_name",
        "signature",
        "program_id",
        to_rfc3339("event_time").alias("timestamp"),
    )
    value = json_document(envelope, "data", "event_data")
    return events.withColumns(
        {"topic": F.col("event_name"), "key": F.col("signature"), "value": value}
    )


class TopicFolder(Table):
    """A file-based queue with one folder per topic. A replayed batch is not published twice."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "key string, value string, notification_id bigint, ordinal int, topic string"
        super().__init__(
            spark,
            path,
            schema,
            keys=["notification_id", "ordinal"],
            partition_by=["topic"],
        )

    def publish(self, events: DataFrame, batch_id: int) -> None:
        self.append_batch(to_records(events), batch_id)

    def records(self) -> DataFrame:
        """Return all published records, with the column names that consumers expect."""
        return self.read().selectExpr(
            "topic", "key AS record_key", "value AS record_value"
        )


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka producer with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    brokers: str

    def publish(self, events: DataFrame, batch_id: int) -> None:
        records = to_records(events).select("topic", "key", "value")
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        ).save()
