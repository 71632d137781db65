"""Consumers of the event queue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmill.analytics.tokens import (
    TRANSFER_DATA_SCHEMA,
    TRANSFER_SUFFIX,
    transfer_columns,
)
from slotmill.functions.json_values import as_string, with_json
from slotmill.operators.evaluation import cached
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.table import Table, insert_concurrently
from slotmill.sinks.totals import RunningTotals
from slotmill.sources.topics import parse_records
from slotmill.streaming.runner import BatchSink, Schedule, start, start_distinct

_MESSAGE_KEY = ("topic", "partition_no", "record_offset")
_MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, record_offset bigint, status string"
)
_EVENT_SCHEMA = "event_name string, signature string, program_id string, event_data string, sent_at timestamp"


@dataclass(frozen=True)
class TopicLanding:
    """Ingests each message once, storing valid events and quarantining invalid records with their raw value."""

    events: Table
    quarantine: Table

    @classmethod
    def at(
        cls, spark: SparkSession, events_path: str, quarantine_path: str
    ) -> TopicLanding:
        return cls(
            Table(
                spark, events_path, f"{_MESSAGE_SCHEMA}, {_EVENT_SCHEMA}", _MESSAGE_KEY
            ).create(),
            Table(
                spark,
                quarantine_path,
                f"{_MESSAGE_SCHEMA}, record_key string, record_value string",
                _MESSAGE_KEY,
            ).create(),
        )

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        return start(messages, self.land_batch, schedule)

    def land_batch(self, messages: DataFrame, batch_id: int) -> None:
        with cached(
            parse_records(first_per_key(messages, _MESSAGE_KEY, ["appended_at"]))
        ) as parsed_df:
            valid_df = parsed_df.filter("status = 'ok'")
            invalid_df = parsed_df.filter("status != 'ok'")
            insert_concurrently((self.events, valid_df), (self.quarantine, invalid_df))

    def outcomes(self) -> DataFrame:
        """Return the ingestion result of every message, read from both tables."""
        invalid_df = self.quarantine.read().select(*_MESSAGE_KEY, "status")
        return self.events.read().unionByName(invalid_df, allowMissingColumns=True)


def start_transfers(
    messages: DataFrame, sink: BatchSink, schedule: Schedule
) -> StreamingQuery:
    """Start a query that writes deduplicated transfers from the queue to ``sink``.

    Messages have no event ID, so transfers are deduplicated by signature, program, sender, receiver and amount.
    """
    schema = f"struct<event_name: variant, signature: variant, program_id: variant, data: {TRANSFER_DATA_SCHEMA}>"
    prefilter_sql = rf"contains(record_value, '{TRANSFER_SUFFIX}') OR contains(record_value, r'\u00')"
    parsed_df = with_json(messages.filter(prefilter_sql), "record_value", schema)
    transfers = parsed_df.filter(
        as_string("doc.event_name").endswith(TRANSFER_SUFFIX)
    ).select(
        as_string("doc.signature").alias("signature"),
        as_string("doc.program_id").alias("program_id"),
        *transfer_columns("doc.data"),
    )
    return start_distinct(transfers.dropna(), sink, schedule)


class WalletBalances(RunningTotals):
    """Running balances per wallet and token. :meth:`apply` is a sink for :func:`start_transfers`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "program_id string, wallet string, balance decimal(38,0), transfers bigint"
        )
        super().__init__(
            spark,
            path,
            schema,
            ["program_id", "wallet"],
            {"balance": "sum", "transfers": "sum"},
        )

    def apply(self, transfers: DataFrame, batch_id: int) -> None:
        ledger_entries = transfers.selectExpr(
            "program_id",
            "stack(2, sender, -amount, 1, receiver, amount, int(sender != receiver)) AS (wallet, change, counted)",
        )
        balance_deltas = ledger_entries.groupBy(*self.keys).agg(
            F.expr("sum(change) AS balance"), F.expr("sum(counted) AS transfers")
        )
        self.accumulate(balance_deltas, batch_id)
