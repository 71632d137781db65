"""Read and parse event messages from Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.functions.json_values import (
    as_string_sql,
    is_object_sql,
    canonicalize_variant,
    with_json,
)
from slotmill.functions.times import parse_rfc3339
from slotmill.operators.evaluation import with_struct_fields

_RECORD_SCHEMA = "struct<event_name: variant, signature: variant, program_id: variant, timestamp: variant, data: variant>"


def stream_kafka(spark: SparkSession, brokers: str, topic_pattern: str) -> DataFrame:
    """Subscribe to the topics that match a pattern. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
    }
    return from_kafka_rows(spark.readStream.load(format="kafka", **options))


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``topic_messages`` schema."""
    return kafka_df.selectExpr(
        "topic",
        "cast(partition AS bigint) AS partition_no",
        "offset AS record_offset",
        "timestamp AS appended_at",
        "cast(key AS string) AS record_key",
        "cast(value AS string) AS record_value",
    )


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse each ``record_value``, adding its fields and a validation ``status`` as columns.

    The status is ``malformed`` (not a single JSON object), ``incomplete`` (a field is missing or has the wrong type),
    ``bad_time`` or ``ok``.
    """
    parsed_df = with_json(messages, "record_value", _RECORD_SCHEMA).selectExpr(
        "*",
        *(
            f"{as_string_sql(f'doc.{name}')} AS {name}"
            for name in ("event_name", "signature", "program_id")
        ),
        f"{as_string_sql('doc.timestamp')} AS time_text",
    )
    status_sql = f"""CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN event_name IS NULL OR signature IS NULL OR program_id IS NULL OR time_text IS NULL
            OR NOT {is_object_sql("doc.data")} THEN 'incomplete'
        WHEN sent_at IS NULL THEN 'bad_time'
        ELSE 'ok' END"""
    timestamped_df = with_struct_fields(
        parsed_df, F.struct(parse_rfc3339("time_text").alias("sent_at"))
    )
    new_columns = {
        "status": F.expr(status_sql),
        "event_data": canonicalize_variant("doc.data", "record_value", "data"),
    }
    return timestamped_df.withColumns(new_columns).drop("doc")
