"""Decoding and auditing transaction logs directly, without an event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotmill.analytics import log_audits
from slotmill.catalog.idl import extract_error_names
from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import decode, match_definitions
from slotmill.decoding.leftovers import INTEGER_CONVERSION_FAILED
from slotmill.decoding.typed import decode_typed
from slotmill.indexing.calls import (
    build_call_graph,
    find_error_causes,
    compute_instruction_costs,
)
from slotmill.indexing.transactions import payloads
from slotmill.indexing.upgrades import upgrade_impact
from slotmill.operators.evaluation import materialize
from slotmill.plans.shared import EXCHANGE_PROGRAM
from slotmill.session import scratch_folder
from slotmill.sinks.typed_tables import TypedTables
from slotmill.sources.tables import Dataset

TOKEN_PROGRAM = "A1o6DvUJRSpnwbeReJh2Wv75nPyacAAxPQkqnx7QVEAp"
COUNCIL_PROGRAM = "B3GJ8WyHfiiyuyUHMM4uKDq6TScnr5Ljaj2CfU12Edeg"
LENDING_PROGRAM = "GBqRXz7hM6skfakCgfLTAqe8WL6XV2iTYb5zAtAvWtuf"
KEEPER_PROGRAM = "42rBuMwgrRCkz9QHC9rEB8iCwASQ63cN4Lfmk3L3u4Br"
KEEPER_PING = (
    ("keeper", "pubkey"),
    ("round_no", "u64"),
    ("healthy", "bool"),
    ("note", "option<string>"),
)


def _load_logs_and_catalog(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Catalog]:
    data = Dataset(spark, folder)
    return data.read("chain_transactions"), data.catalog(with_prefixes=False)


def _decode_typed_event(
    spark: SparkSession, folder: str, program_id: str, name: str
) -> DataFrame:
    documents, catalog = _load_logs_and_catalog(spark, folder)
    definition = catalog.definition(program_id, name)
    return decode_typed(payloads(documents, definition.discriminator), definition)


def extract_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Extract raw event payloads from the logs of successful transactions."""
    raw_payloads = payloads(Dataset(spark, folder).read("chain_transactions"))
    return raw_payloads.selectExpr(
        "signature",
        "log_index",
        "slot",
        "discriminator",
        "lower(hex(body)) AS body_hex",
    )


def data_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data lines that produce events, and the remaining lines by drop reason."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    return log_audits.count_data_line_outcomes(documents, catalog.valid())


def unknown_discriminators(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the events dropped because no IDL defines them, by emitting program."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    return log_audits.summarize_unknown_discriminators(documents, catalog.valid())


def decode_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every recognised event that fails to decode, with its raw bytes and failure reason."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    return log_audits.find_decode_failures(documents, catalog.valid())


def decode_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily schema drift: the share of each program's own payloads that do not match its IDL."""
    return log_audits.compute_daily_idl_drift(*_load_logs_and_catalog(spark, folder))


def emitter_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the program that emitted each payload and any other programs it is attributed to."""
    return log_audits.attribute_payloads(*_load_logs_and_catalog(spark, folder))


def program_call_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the program call graph, with call outcomes and compute costs."""
    return build_call_graph(Dataset(spark, folder).read("chain_transactions"))


def compute_cost_by_instruction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compute cost per program and instruction, including and excluding nested calls."""
    return compute_instruction_costs(Dataset(spark, folder).read("chain_transactions"))


def decode_typed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the token program's transfers into typed columns."""
    transfers = _decode_typed_event(spark, folder, TOKEN_PROGRAM, "Transfer")
    return transfers.selectExpr(
        "signature",
        "log_index",
        "slot",
        "`from` AS sender",
        "`to` AS receiver",
        "amount",
    )


def decode_typed_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the exchange program's swaps into typed columns, including an enum and signed and 128-bit integers."""
    fields = (
        "pool",
        "trader",
        "side",
        "base_amount",
        "quote_amount",
        "fee_bps",
        "sqrt_price",
        "inventory",
        "tick",
    )
    return _decode_typed_event(spark, folder, EXCHANGE_PROGRAM, "SwapExecuted").select(
        "signature", "log_index", *fields
    )


def decode_typed_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the council program's proposals into typed columns, including strings, lists, bytes and options."""
    fields = (
        "proposal_no",
        "title",
        "summary",
        "choices",
        "lower(hex(attachment)) AS attachment",
        "quorum",
        "urgent",
    )
    return _decode_typed_event(
        spark, folder, COUNCIL_PROGRAM, "ProposalCreated"
    ).selectExpr("signature", "log_index", *fields)


def decode_typed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the lending program's new loans into typed columns, flattening nested structs and an enum with fields."""
    return _decode_typed_event(spark, folder, LENDING_PROGRAM, "LoanOpened").selectExpr(
        "signature",
        "log_index",
        "borrower",
        "terms.principal",
        "terms.rate_bps",
        "terms.due",
        "terms.pledge.vault AS pledge_vault",
        "terms.pledge.amount AS pledge_amount",
        "schedule.variant AS schedule",
        "schedule.payments",
        "schedule.gap_days",
        "schedule.days AS custom_days",
        "limits",
    )


def decode_legacy_signed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every event as legacy indexers did, flagging fallbacks caused only by a negative number."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    decoded = decode(
        match_definitions(payloads(documents), catalog.valid()),
        catalog,
        refuse_negatives=True,
    )
    return decoded.selectExpr(
        "signature",
        "log_index",
        "program_id",
        "definition_name",
        "decoded AS event_data",
        f"fault_reason <=> '{INTEGER_CONVERSION_FAILED}' AS sign_fault",
    )


def register_custom_event(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``KeeperPing``, which no IDL file defines, and decode it like any other event."""
    data = Dataset(spark, folder)
    catalog = (
        data.catalog()
        .register(KEEPER_PROGRAM, "KeeperPing", KEEPER_PING)
        .only([KEEPER_PROGRAM])
    )
    pings = payloads(
        data.read("chain_transactions"),
        catalog.definition(KEEPER_PROGRAM, "KeeperPing").discriminator,
    )
    return decode(match_definitions(pings, catalog), catalog).selectExpr(
        "signature",
        "log_index",
        "event_name",
        "decoded AS event_data",
        "if(decoded IS NULL, hex(body), NULL) AS fallback_hex",
    )


def typed_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed table per event definition, and return a profile of their fields."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    return TypedTables.write(
        payloads(documents), catalog.valid(), scratch_folder(spark, "typed-events")
    ).profile()


def idl_upgrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the historical payloads that each candidate IDL would decode differently, newly decode or no longer decode."""
    documents, catalog = _load_logs_and_catalog(spark, folder)
    return upgrade_impact(
        payloads(documents), catalog, Dataset(spark, folder).read("idl_candidates")
    )


def program_error_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the program and instruction that caused each transaction failure, with the error name from the IDL."""
    data = Dataset(spark, folder)
    return find_error_causes(
        data.read("chain_transactions"),
        materialize(extract_error_names(data.idl_files())),
    )
