"""Validation, deduplication and log payload extraction for raw transaction documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.logs import payloads_sql
from slotmill.functions.sql_text import literal
from slotmill.functions.times import block_timestamp
from slotmill.operators.joins import prefilter_by_keys, skew_join
from slotmill.operators.ranking import first_per_key

_SIGNATURE_SQL = "get(signatures, 0)"
_IS_READABLE_SQL = f"tx_encoding = 'json' AND {_SIGNATURE_SQL} IS NOT NULL AND (meta.err IS NOT NULL OR meta.log_messages IS NOT NULL)"


def get_readable_signatures(documents: DataFrame) -> DataFrame:
    """Return the signature of every readable document, including failed transactions."""
    return documents.filter(_IS_READABLE_SQL).selectExpr(
        f"{_SIGNATURE_SQL} AS signature"
    )


def prefilter_by_signatures(documents: DataFrame, signatures: DataFrame) -> DataFrame:
    """Filter documents at the scan by a materialized set of signatures, if that set is small enough."""
    return prefilter_by_keys(
        documents.withColumn("signature", F.expr(_SIGNATURE_SQL)),
        signatures,
        ["signature"],
    ).drop("signature")


def find_unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return unreadable documents with their ``signature``, if any, and the first failed check as ``reason``."""
    reason_sql = """CASE
        WHEN meta IS NULL THEN 'no_meta'
        WHEN meta.err IS NULL AND meta.log_messages IS NULL THEN 'no_logs'
        WHEN NOT tx_encoding <=> 'json' THEN 'not_json'
        ELSE 'no_signature' END"""
    unreadable = documents.filter(f"({_IS_READABLE_SQL}) IS NOT TRUE")
    return unreadable.selectExpr(
        "*", f"{_SIGNATURE_SQL} AS signature", f"{reason_sql} AS reason"
    )


def rejects(documents: DataFrame) -> DataFrame:
    """Return unreadable documents that may have contained events, flagged ``recovered`` if another fetch is readable."""
    readable = (
        get_readable_signatures(documents)
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    joined = skew_join(
        find_unreadable_documents(documents).filter("meta.err IS NULL"),
        readable,
        ["signature"],
        "left",
    )
    return joined.fillna({"recovered": False})


def transactions(
    documents: DataFrame, payload_filter: str | None = None, **extra_columns: str
) -> DataFrame:
    """Deduplicate readable documents by signature, keeping the earliest fetch.

    ``payloads`` are extracted before the shuffle, so the log text is only shuffled if the caller uses ``logs``.
    ``payload_filter`` (a SQL predicate on a payload ``p``) and ``extra_columns`` (SQL expressions over ``logs``)
    are also evaluated before the shuffle.
    """
    payload_array_sql = payloads_sql("if(meta.err IS NULL, meta.log_messages, NULL)")
    if payload_filter:
        payload_array_sql = f"filter({payload_array_sql}, p -> {payload_filter})"
    candidates = documents.filter(_IS_READABLE_SQL).selectExpr(
        f"{_SIGNATURE_SQL} AS signature",
        "* EXCEPT (signatures, tx_encoding, meta)",
        "size(signatures) AS signers",
        "meta.fee",
        "meta.err",
        "meta.log_messages AS logs",
        f"{payload_array_sql} AS payloads",
    )
    enriched = candidates.withColumns(
        {name: F.expr(sql) for name, sql in extra_columns.items()}
    )
    deduplicated = first_per_key(enriched, ["signature"], ["fetch_id"])
    return deduplicated.withColumn("block_time", block_timestamp("block_time"))


def filter_successful(
    documents: DataFrame, payload_filter: str | None = None
) -> DataFrame:
    """Return successful transactions. Failed transactions are rolled back, so their events are not valid."""
    return transactions(documents, payload_filter).filter("err IS NULL")


def payloads(documents: DataFrame, discriminator: str | None = None) -> DataFrame:
    """Return ``(signature, slot, log_index, discriminator, body)`` for each payload of each successful transaction."""
    payload_filter = discriminator and f"p.discriminator = {literal(discriminator)}"
    return filter_successful(documents, payload_filter).selectExpr(
        "signature", "slot", "inline(payloads)"
    )
