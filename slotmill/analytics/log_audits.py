"""Audits of logs against the catalog: dropped payloads, decode failures and emitter attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import match_definitions, with_decode_errors
from slotmill.functions.ids import DISCRIMINATOR_BYTES
from slotmill.functions.logs import (
    DATA_LINE_PATTERN,
    DATA_PREFIX,
    body_sql,
    discriminator_sql,
    encoded_data_sql,
)
from slotmill.functions.sql_text import is_in_sql
from slotmill.functions.times import utc_day
from slotmill.indexing.calls import extract_emitted_payloads
from slotmill.indexing.transactions import payloads, transactions


def count_data_line_outcomes(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Count data lines by outcome. Each line counts once, either as decoded or under its first failure reason."""
    data_lines_sql = f"filter(logs, line -> startswith(line, '{DATA_PREFIX}'))"
    lines = transactions(documents, lines=data_lines_sql).selectExpr(
        "signature", "err", "posexplode(lines) AS (place, line)"
    )
    base64_sql = encoded_data_sql("line")
    is_valid_base64 = f"(octet_length(text) % 4 = 0 AND (text != '' OR line RLIKE r'{DATA_LINE_PATTERN}'))"
    parsed = lines.selectExpr("*", f"{base64_sql} AS text").selectExpr(
        "*", f"unbase64(if({is_valid_base64}, text, NULL)) AS bytes"
    )
    validated = parsed.selectExpr(
        "signature",
        "place",
        f"""CASE WHEN err IS NOT NULL THEN 'failed_transaction'
                 WHEN NOT startswith(line, '{DATA_PREFIX} ') THEN 'no_space'
                 WHEN bytes IS NULL THEN 'bad_base64'
                 WHEN length(bytes) < {DISCRIMINATOR_BYTES} THEN 'too_short' END AS refusal""",
        f"if(err IS NULL, {discriminator_sql('bytes')}, NULL) AS discriminator",
        f"{body_sql('bytes')} AS body",
    )
    outcome_sql = """coalesce(refusal, CASE WHEN count(layout_key) = 0 THEN 'unknown_discriminator'
                                        WHEN count(layout_key) > count(fault_reason) THEN 'decoded'
                                        ELSE 'fallback' END)"""
    matched = with_decode_errors(match_definitions(validated, catalog, "left"), catalog)
    line_outcomes = matched.groupBy("signature", "place", "refusal").agg(
        F.expr(f"{outcome_sql} AS outcome")
    )
    return line_outcomes.groupBy("outcome").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT signature) AS transactions"),
    )


def find_unknown_payloads(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return payloads that match no definition, with their emitter (``none`` if the call stack is empty)."""
    known_discriminators = {
        definition.discriminator for definition in catalog.definitions
    }
    return extract_emitted_payloads(
        documents, f"NOT {is_in_sql('p.discriminator', known_discriminators)}"
    ).fillna({"emitter": "none"})


def summarize_unknown_discriminators(
    documents: DataFrame, catalog: Catalog
) -> DataFrame:
    """Summarize payloads dropped due to a missing definition by emitter and discriminator, with their slot range."""
    return (
        find_unknown_payloads(documents, catalog)
        .groupBy("emitter", "discriminator")
        .agg(
            F.expr("count(*) AS payloads"),
            F.expr("count(DISTINCT signature) AS transactions"),
            F.expr("min(slot) AS first_slot"),
            F.expr("max(slot) AS last_slot"),
            F.expr("min(length(body)) AS min_length"),
            F.expr("max(length(body)) AS max_length"),
        )
    )


def find_decode_failures(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each payload-definition match that fails to decode, with its body bytes and first error."""
    decoded = with_decode_errors(
        match_definitions(payloads(documents), catalog), catalog
    )
    return decoded.filter("fault_reason IS NOT NULL").selectExpr(
        "signature",
        "log_index",
        "program_id",
        "definition_name",
        "hex(body) AS body_hex",
        "length(body) AS body_length",
        "field_count",
        "fault_reason AS reason",
    )


def compute_daily_idl_drift(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the daily fraction of each program's payloads that its own IDL cannot decode, to detect stale IDLs."""
    programs_with_idl = [
        program.program_id for program in catalog.programs if program.has_idl
    ]
    emitted = extract_emitted_payloads(documents).filter(
        f"block_time IS NOT NULL AND {is_in_sql('emitter', programs_with_idl)}"
    )
    matched = emitted.withColumnRenamed("emitter", "program_id").join(
        catalog.frame(documents.sparkSession), ["program_id", "discriminator"], "left"
    )
    return (
        with_decode_errors(matched, catalog)
        .groupBy("program_id", utc_day("block_time").alias("event_date"))
        .agg(
            F.expr("count(layout_key) - count(fault_reason) AS decoded"),
            F.expr("count(fault_reason) AS fallbacks"),
            F.expr("count_if(layout_key IS NULL) AS unmatched"),
            F.expr(
                "count_if(layout_key IS NULL OR fault_reason IS NOT NULL) / count(*) AS failure_share"
            ),
        )
    )


def attribute_payloads(documents: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each payload's emitter and the ``other_programs`` it is attributed to through a shared discriminator."""
    is_valid = is_in_sql(
        "program_id",
        [program.program_id for program in catalog.programs if program.is_valid],
    )
    programs_by_discriminator = (
        catalog.frame(documents.sparkSession, broadcast=False)
        .groupBy("discriminator")
        .agg(
            F.expr("collect_list(program_id) AS definers"),
            F.expr(
                f"sort_array(collect_list(if({is_valid}, program_id, NULL))) AS credited"
            ),
        )
    )
    return (
        extract_emitted_payloads(documents)
        .join(F.broadcast(programs_by_discriminator), "discriminator", "left")
        .selectExpr(
            "signature",
            "log_index",
            "emitter",
            "depth",
            "coalesce(array_contains(definers, emitter), false) AS emitter_defines",
            "coalesce(array_except(credited, array(emitter)), array()) AS other_programs",
        )
    )
