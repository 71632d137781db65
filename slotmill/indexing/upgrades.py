"""Analyze the impact of IDL upgrades and reindex historical events once they are active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.catalog.registry import MAX_DEFINITIONS, Catalog, check_size
from slotmill.decoding.fold import with_decoded
from slotmill.indexing.backfill import Backfill
from slotmill.indexing.listings import deduplicate_listings, filter_by_programs
from slotmill.indexing.transactions import get_readable_signatures
from slotmill.operators.evaluation import materialize, create_local_dataframe
from slotmill.operators.joins import skew_join
from slotmill.sinks.store import BACKFILL, EventStore
from slotmill.sinks.table import in_turn
from slotmill.sources.schemas import EVENT_COLUMNS

_CHANGES_SCHEMA = "file_name string, program_id string, definition_name string, discriminator string, old bigint, new bigint"


def merge_candidate_idls(
    idl_files_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Union current and candidate IDLs, prefixing file names so a loadable candidate takes precedence for its address."""
    current_df = idl_files_df.selectExpr(
        "concat('current/', file_name) AS file_name", "file_text"
    )
    return current_df.union(
        candidates_df.selectExpr("concat('new/', file_name)", "file_text")
    )


def upgrade_impact(
    payloads_df: DataFrame, catalog: Catalog, candidates_df: DataFrame
) -> DataFrame:
    """Return the payloads that each candidate file, evaluated independently, decodes differently from the active IDL.

    Under either IDL, a payload's outcome is ``unmatched``, ``fallback`` or ``decoded``. Candidates that fail to load or
    have an invalid address are logged and skipped. Only payloads whose layout changes are decoded.
    """
    changes, layouts = [], {}
    for file_name, candidate in Catalog.load_each(candidates_df).items():
        candidate = candidate.valid()
        active = catalog.only(candidate.program_ids)
        versions = [
            {d.name: d for d in version.definitions} for version in (active, candidate)
        ]
        for name, definition in (versions[0] | versions[1]).items():
            old_key, new_key = (
                version[name].layout_key if name in version else None
                for version in versions
            )
            if old_key != new_key:
                changes.append(
                    (
                        file_name,
                        definition.program_id,
                        name,
                        definition.discriminator,
                        old_key,
                        new_key,
                    )
                )
                layouts |= {
                    version[name].layout_key: version[name].layout
                    for version in versions
                    if name in version
                }
        check_size(len(changes), MAX_DEFINITIONS, "changed event definitions")

    affected_df = payloads_df.join(
        F.broadcast(
            create_local_dataframe(payloads_df.sparkSession, changes, _CHANGES_SCHEMA)
        ),
        "discriminator",
    )
    for side in ("old", "new"):
        decoded_df = with_decoded(affected_df, layouts, key=side).drop(
            "fault_reason", "fault_message"
        )
        affected_df = decoded_df.withColumnRenamed("decoded", f"{side}_data")
    outcome_exprs = (
        f"if({side} IS NULL, 'unmatched', if({side}_data IS NULL, 'fallback', 'decoded')) AS {side}_outcome"
        for side in ("old", "new")
    )
    comparison_df = affected_df.selectExpr(
        "file_name",
        "signature",
        "log_index",
        "program_id",
        "definition_name",
        *outcome_exprs,
        "old_data",
        "new_data",
    )
    return comparison_df.filter("old_outcome != new_outcome OR old_data != new_data")


@in_turn
def reindex(store: EventStore, backfill: Backfill) -> DataFrame:
    """Reconcile the store with a fresh backfill in a single update and return each changed id with its ``change``.

    Adding or dropping definitions shifts ordinals and therefore event ids. Rows are ``added`` or ``updated``, and a
    backfilled row is ``removed`` if the backfill covers its program and transaction but no longer produces its id.
    Other live rows, and historical rows whose source documents are missing, are retained. The operation is idempotent.
    """
    if (
        backfill.limit is not None
        or backfill.single_program
        or backfill.heard is not None
    ):
        raise ValueError(
            "Reindexing needs a full backfill, or it would remove what the backfill passes over."
        )
    event_struct = f"struct({', '.join(EVENT_COLUMNS)})"
    stored_df = store.read().selectExpr("event_id", f"{event_struct} AS old")
    comparison_df = stored_df.join(
        backfill.events().selectExpr("event_id", f"{event_struct} AS new"),
        "event_id",
        "full",
    )
    diff_df = materialize(
        comparison_df.filter("NOT old <=> new AND (new IS NOT NULL OR old.slot != 0)")
    )

    covered_df = deduplicate_listings(
        filter_by_programs(backfill.listings, backfill.catalog.program_ids)
    ).drop("slot")
    covered_df = covered_df.join(
        get_readable_signatures(backfill.documents).distinct(), "signature"
    )
    missing_df = diff_df.filter("new IS NULL").select(
        "event_id", "old.program_id", "old.signature"
    )
    deletes_df = materialize(
        skew_join(
            missing_df, covered_df, ["program_id", "signature"], "left_semi"
        ).select("event_id")
    )
    upserts_df = diff_df.filter("new IS NOT NULL")
    store.update(
        upserts_df.select("new.*", F.lit(BACKFILL).alias("origin")), deletes_df
    )
    changes_df = upserts_df.selectExpr(
        "event_id", "if(old IS NULL, 'added', 'updated') AS change"
    )
    return changes_df.union(deletes_df.selectExpr("event_id", "'removed'"))
