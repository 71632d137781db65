"""Maintenance jobs that update an event store in place. Each job is atomic and idempotent."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.analytics.consistency import find_duplicate_rows
from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import decode
from slotmill.functions.fallbacks import filter_fallbacks
from slotmill.functions.ids import event_id
from slotmill.functions.sql_text import literal
from slotmill.indexing.listings import with_chain_position
from slotmill.indexing.numbering import with_ordinal
from slotmill.operators.evaluation import materialize
from slotmill.sinks.store import BACKFILL, BOTH, LIVE, EventStore
from slotmill.sinks.table import in_turn
from slotmill.sources.schemas import EVENT_COLUMNS, EVENT_HEADER_COLUMNS


@in_turn
def merge_events(store: EventStore, events: DataFrame) -> None:
    """Upsert live or backfill events, one per id, preferring the backfill row regardless of arrival order.

    Backfill rows have the actual slot and block time, which live rows lack. Ids seen in both sources get the origin
    ``both``. Imported rows are treated as live if their slot is 0.
    """
    columns_sql = ", ".join(EVENT_COLUMNS)
    inferred_origin_sql = f"if(origin IN ('{LIVE}', '{BACKFILL}', '{BOTH}'), origin, if(slot = 0, '{LIVE}', '{BACKFILL}'))"
    stored = store.read().selectExpr(
        "event_id",
        f"struct({columns_sql}) AS old",
        f"{inferred_origin_sql} AS old_origin",
    )
    incoming = events.selectExpr("event_id", f"struct({columns_sql}) AS new", "origin")
    changes = (
        incoming.join(stored, "event_id", "left")
        .filter(f"old_origin IS NULL OR old_origin NOT IN (origin, '{BOTH}')")
        .selectExpr(
            f"if(old_origin IS NULL OR origin = '{BACKFILL}', new, old) AS winner",
            f"if(old_origin IS NULL, origin, '{BOTH}') AS origin",
        )
    )
    store.update(materialize(changes.select("winner.*", "origin")))


@in_turn
def repair_live_slots(store: EventStore, listings: DataFrame) -> DataFrame:
    """Update slot-0 rows with the slot and block time from their signature's listing, and return the updated rows."""
    enriched_events = with_chain_position(store.read().filter("slot = 0"), listings)
    repaired = materialize(
        enriched_events.filter("is_listed").select(*EVENT_COLUMNS, "origin")
    )
    store.update(repaired)
    return repaired


@in_turn
def redecode_fallbacks(store: EventStore, catalog: Catalog) -> DataFrame:
    """Retry decoding the stored fallback rows and update the data of those that succeed.

    Returns every fallback with its ``outcome``: ``repaired``, ``still_failing`` or ``no_definition``.
    """
    is_hex = rf"fallback_hex RLIKE r'^[{string.hexdigits}]*+\z' AND length(fallback_hex) % 2 = 0"
    fallbacks = filter_fallbacks(store.read()).selectExpr(
        "*",
        "fallback_name AS definition_name",
        f"if({is_hex}, unhex(fallback_hex), NULL) AS body",
    )
    definitions = catalog.frame(store.spark).select(
        "program_id", "definition_name", "layout_key"
    )
    outcomes = decode(
        fallbacks.join(definitions, ["program_id", "definition_name"], "left"), catalog
    ).selectExpr(
        *EVENT_HEADER_COLUMNS,
        "origin",
        "decoded AS event_data",
        """CASE WHEN layout_key IS NULL THEN 'no_definition'
                WHEN decoded IS NULL THEN 'still_failing' ELSE 'repaired' END AS outcome""",
    )
    outcomes = materialize(outcomes)
    store.update(outcomes.filter("outcome = 'repaired'"))
    return outcomes.select(
        "event_id", "program_id", "event_name", "outcome", "event_data"
    )


@in_turn
def rename_prefix(
    store: EventStore, old: str, new: str, ordinals: int = 1000
) -> DataFrame:
    """Rename an event name prefix and recompute the ids to match future runs that use the new prefix.

    An ordinal cannot be read from its id, so it is recovered by trying the first ``ordinals`` values. Returns every
    affected row with its ``outcome``: ``renamed``, ``already_there`` (the old row is deleted) or ``no_ordinal``
    (the row is left unchanged).
    """
    if old == new:
        raise ValueError("The new prefix must differ from the old one.")
    stored = store.read()
    affected = stored.filter(f"startswith(event_name, {literal(old + '_')})")
    renamed = (
        with_ordinal(affected, ordinals)
        .selectExpr(
            "* EXCEPT (event_id, event_name)",
            "event_id AS old_event_id",
            f"concat({literal(new)}, substring(event_name, {len(old) + 1})) AS event_name",
        )
        .withColumn("event_id", F.coalesce(event_id(), "old_event_id"))
    )
    outcome_sql = "CASE WHEN ordinal IS NULL THEN 'no_ordinal' WHEN taken THEN 'already_there' ELSE 'renamed' END"
    with_conflict_flag = renamed.join(
        stored.selectExpr("event_id", "true AS taken"), "event_id", "left"
    )
    outcomes = materialize(
        with_conflict_flag.withColumn("outcome", F.expr(outcome_sql))
    )
    store.update(
        outcomes.filter("outcome = 'renamed'"),
        removed_ids=outcomes.filter("ordinal IS NOT NULL").selectExpr(
            "old_event_id AS event_id"
        ),
    )
    return outcomes.selectExpr(
        "old_event_id",
        "ordinal",
        "if(ordinal IS NULL, NULL, event_id) AS new_event_id",
        "event_name AS new_event_name",
        "outcome",
    )


@in_turn
def remove_double_writes(store: EventStore) -> DataFrame:
    """Delete and return live rows that duplicate a backfilled event under a different id.

    The matching backfill rows get the origin ``both``, so that a rerun does not match them against other
    live rows.
    """
    stored = store.read()
    duplicates = materialize(find_duplicate_rows(stored.filter(f"origin != '{BOTH}'")))
    live_duplicates = duplicates.filter("is_live")
    backfill_matches = duplicates.filter("NOT is_live")
    store.update(
        stored.join(backfill_matches, "event_id", "left_semi").withColumn(
            "origin", F.lit(BOTH)
        ),
        live_duplicates,
    )
    return live_duplicates.select("event_id", "signature", "program_id", "event_name")
