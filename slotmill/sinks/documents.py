"""Events as JSON documents with nested payloads, used for exchange between backends and as a standalone store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotmill.functions.json_values import (
    is_object_sql,
    json_document,
    canonicalize_variant,
    with_json,
)
from slotmill.functions.times import to_rfc3339, utc_day
from slotmill.sinks.table import Table
from slotmill.sinks.writing import build_append_writer
from slotmill.sources.schemas import EVENT_COLUMNS, STORED_EVENTS


class DocumentStore(Table):
    """A JSON Lines table partitioned by event date. ``event_data`` must be a single-line JSON object.

    ``unique`` names the unique key column. The document databases that this emulates use the signature as their
    unique key, and so keep only the first event of each transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unique: str = "signature",
        id_member: str = "_id",
    ):
        schema = (
            f"{id_member} string, slot bigint, signature string, program_id string, event_name string,"
            " data string, timestamp string, event_date date"
        )
        super().__init__(
            spark, path, schema, keys=[unique], partition_by=["event_date"]
        )
        self.id_member = id_member

    def _read(self, folder: str) -> DataFrame:
        """Read documents as event rows. Declaring ``data`` as a string makes Spark return its raw JSON unchanged.

        A recursive event can exceed the nesting limit of Spark's parser. Such a document is recovered by splitting
        it at ``data``, which is written last, so that one malicious event cannot make the store unreadable.
        """
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("unparsed", "string")
        )
        header_expr = """substring_index(unparsed, ',"data":', 1)"""
        rescued = F.from_json(
            F.expr(f"concat({header_expr}, '}}')"), self.schema, {"mode": "FAILFAST"}
        ).withField(
            "data",
            F.expr(
                f"substring(left(unparsed, length(unparsed) - 1), length({header_expr}) + 9)"
            ),
        )
        documents = reader.json(
            folder, columnNameOfCorruptRecord="unparsed"
        ).withColumn("rescued", rescued)
        aliases = {
            self.id_member: "event_id",
            "data": "event_data",
            "timestamp": "time_text",
        }
        events = documents.selectExpr(
            *(
                f"coalesce(rescued.{name}, {name}) AS {aliases.get(name, name)}"
                for name in self.schema.names
            )
        )
        return events.withColumn("event_time", F.expr("timestamp(time_text)")).select(
            *EVENT_COLUMNS, "time_text"
        )

    def _stored_form(self, df: DataFrame, state: dict) -> DataFrame:
        header = F.struct(
            F.expr(f"event_id AS {self.id_member}"),
            "slot",
            "signature",
            "program_id",
            "event_name",
            to_rfc3339("event_time").alias("timestamp"),
        )
        document = json_document(header, "data", "event_data")
        return df.select(
            document.alias("value"), utc_day("event_time").alias("event_date")
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        build_append_writer(df, self.partition_by).text(folder)


def _open_export_store(spark: SparkSession, folder: str) -> DocumentStore:
    return DocumentStore(spark, folder, unique="event_id", id_member="id")


def export_events(events: DataFrame, folder: str, quarantine: str) -> int:
    """Export new events as documents and return the count. Rows whose payload is not a JSON object are quarantined."""
    spark = events.sparkSession
    parsed = with_json(events, "event_data")
    is_object = is_object_sql("doc")
    canonical_json = canonicalize_variant("doc", "event_data")
    export_store = _open_export_store(spark, folder).create()
    num_exported = export_store.insert(
        parsed.filter(is_object), lambda df: df.withColumn("event_data", canonical_json)
    )
    quarantine_table = Table(
        spark, quarantine, f"{STORED_EVENTS}, reason string", keys=["event_id"]
    ).create()
    if num_exported < events.count():
        quarantine_table.insert(
            parsed.filter(f"NOT {is_object}").withColumn(
                "reason", F.lit("not_an_object")
            )
        )
    return num_exported


def import_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents back as event rows, keeping the exported timestamp string in ``time_text``."""
    return _open_export_store(spark, folder).read()
