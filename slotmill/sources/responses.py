"""Ingest raw RPC responses to transaction fetches, storing valid ones and quarantining the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.functions.json_trees import canonical_json
from slotmill.functions.json_values import (
    as_long,
    as_string_sql,
    is_non_null_sql,
    with_json,
)
from slotmill.operators.evaluation import cached
from slotmill.sinks.table import Table, insert_concurrently
from slotmill.sources.schemas import CHAIN_TRANSACTIONS

_RESPONSE_SCHEMA = """struct<error: variant, result: struct<
    slot: variant, blockTime: variant,
    meta: struct<err: variant, fee: variant, computeUnitsConsumed: variant, logMessages: array<variant>>,
    transaction: struct<signatures: array<variant>, message: struct<accountKeys: array<variant>>>>>"""

_QUARANTINE_SCHEMA = (
    "response_id bigint, status string, slot bigint, block_time bigint, signature string, err string,"
    " log_count int, response_text string"
)
_VALID_STATUS_FILTER = "status IN ('ok', 'failed')"
_OUTCOME_COLUMNS = (
    "fetch_id AS response_id",
    "status",
    "slot",
    "block_time",
    "get(signatures, 0) AS signature",
    "meta.err",
    "array_size(meta.log_messages) AS log_count",
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a transaction record with a ``status``. Fields of the wrong type become null."""
    meta = "doc.result.meta"
    transaction = "doc.result.transaction"
    signatures_sql = f"transform({transaction}.signatures, s -> {as_string_sql('s')})"
    is_failed_sql = is_non_null_sql(f"{meta}.err")
    status_sql = f"""CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN {is_non_null_sql("doc.error")} THEN 'rpc_error'
        WHEN doc.result IS NULL THEN 'not_found'
        WHEN {meta} IS NULL THEN 'no_meta'
        WHEN {is_failed_sql} THEN 'failed'
        WHEN {meta}.logMessages IS NULL THEN 'no_logs'
        WHEN {transaction} IS NULL THEN 'not_json'
        WHEN get({signatures_sql}, 0) IS NULL THEN 'no_signature'
        ELSE 'ok' END"""
    return with_json(responses, "response_text", _RESPONSE_SCHEMA).select(
        F.expr("response_id AS fetch_id"),
        F.expr(f"{status_sql} AS status"),
        as_long("doc.result.slot").alias("slot"),
        as_long("doc.result.blockTime").alias("block_time"),
        F.expr(f"if({transaction} IS NULL, 'binary', 'json') AS tx_encoding"),
        F.expr(f"{signatures_sql} AS signatures"),
        F.expr(
            f"{as_string_sql(f'get({transaction}.message.accountKeys, 0)')} AS fee_payer"
        ),
        F.struct(
            canonical_json(
                F.expr(f"if({is_failed_sql}, response_text, NULL)"),
                "result",
                "meta",
                "err",
            ).alias("err"),
            as_long(f"{meta}.fee").alias("fee"),
            as_long(f"{meta}.computeUnitsConsumed").alias("compute_units"),
            F.expr(
                f"transform({meta}.logMessages, line -> {as_string_sql('line')}) AS log_messages"
            ),
        ).alias("meta"),
        "response_text",
    )


@dataclass(frozen=True)
class ResponseLanding:
    """A transaction table for backfills, and a quarantine table of invalid responses with rejection reasons."""

    transactions: Table
    quarantine: Table

    @classmethod
    def at(
        cls, spark: SparkSession, transactions_path: str, quarantine_path: str
    ) -> ResponseLanding:
        return cls(
            Table(
                spark, transactions_path, CHAIN_TRANSACTIONS, keys=["fetch_id"]
            ).create(),
            Table(
                spark, quarantine_path, _QUARANTINE_SCHEMA, keys=["response_id"]
            ).create(),
        )

    def ingest(self, responses: DataFrame) -> None:
        """Insert responses that are not already stored. Each response is parsed once for both tables."""
        invalid_text = F.expr(f"if({_VALID_STATUS_FILTER}, NULL, response_text)")
        with cached(
            parse_responses(responses).withColumn("response_text", invalid_text)
        ) as parsed_df:
            invalid_df = parsed_df.filter(f"NOT {_VALID_STATUS_FILTER}").selectExpr(
                *_OUTCOME_COLUMNS, "response_text"
            )
            insert_concurrently(
                (self.transactions, parsed_df.filter(_VALID_STATUS_FILTER)),
                (self.quarantine, invalid_df),
            )

    def outcomes(self) -> DataFrame:
        """Return the ingestion result of every response, read from both tables."""
        valid_df = self.transactions.read().withColumn(
            "status", F.expr("if(meta.err IS NULL, 'ok', 'failed')")
        )
        return valid_df.selectExpr(*_OUTCOME_COLUMNS).unionByName(
            self.quarantine.read().drop("response_text")
        )
