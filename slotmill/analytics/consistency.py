"""Consistency checks across the event store, the queue, and the live and backfill indexers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.fallbacks import with_fallback_parts
from slotmill.functions.ids import event_id, recover_ordinal
from slotmill.functions.json_trees import canonical_json
from slotmill.indexing.numbering import COMMON_ORDINALS
from slotmill.operators.evaluation import (
    materialize,
    save_with_metrics,
    with_struct_fields,
)
from slotmill.operators.joins import fits_broadcast, skew_join
from slotmill.operators.ranking import top_per_group

_EVENT_TYPE_KEYS = ["signature", "program_id", "event_name"]
_EVENT_CONTENT_KEYS = [*_EVENT_TYPE_KEYS, "content"]
_ORDINALS_PER_ROW = 4096


def _find_overlapping_groups(events: DataFrame, keys: list[str]) -> DataFrame:
    counts = events.groupBy(*keys).agg(
        F.expr("count_if(slot = 0) AS live_rows"),
        F.expr("count_if(slot != 0) AS backfill_rows"),
    )
    return counts.selectExpr("*", "least(live_rows, backfill_rows) AS surplus").filter(
        "surplus > 0"
    )


def find_duplicate_rows(events: DataFrame) -> DataFrame:
    """Return rows duplicated across the live and backfill indexers, with ``is_live`` and per-group counts.

    A transaction can legitimately emit identical events, so rows are matched one-to-one in ascending ID order. JSON
    payloads are compared only for transactions written by both indexers.
    """
    # Materialized as hashes, the candidate keys are small and of known size, so the join need not shuffle the store.
    key_hash = F.xxhash64(*_EVENT_TYPE_KEYS).alias("kind")
    candidate_keys = materialize(
        _find_overlapping_groups(events.select(key_hash, "slot"), ["kind"]).select(
            "kind"
        )
    )
    candidates = skew_join(
        events.select(*_EVENT_TYPE_KEYS, "event_id", "slot", "event_data", key_hash),
        candidate_keys,
        ["kind"],
        "left_semi",
    )
    canonical_payload = F.struct(canonical_json("event_data").alias("text"))
    normalized = with_struct_fields(
        with_fallback_parts(candidates), canonical_payload
    ).filter("startswith(text, '{')")
    rows = materialize(
        normalized.selectExpr(
            *_EVENT_TYPE_KEYS,
            "coalesce(fallback_hex, text) AS content",
            "event_id",
            "slot",
        )
    )
    duplicates = skew_join(
        rows, _find_overlapping_groups(rows, _EVENT_CONTENT_KEYS), _EVENT_CONTENT_KEYS
    ).selectExpr("*", "slot = 0 AS is_live")
    return top_per_group(
        duplicates,
        [*_EVENT_CONTENT_KEYS, "is_live"],
        ["event_id"],
        "surplus",
        "event_id",
    ).drop("place", "slot")


def find_double_writes(events: DataFrame) -> DataFrame:
    """Return one row per duplicated event, with the ``surplus_ids`` that deduplication would remove."""
    groups = (
        find_duplicate_rows(events)
        .filter("is_live")
        .groupBy(*_EVENT_CONTENT_KEYS, "live_rows", "backfill_rows", "surplus")
    )
    return groups.agg(F.expr("sort_array(collect_list(event_id)) AS surplus_ids"))


def find_ids_without_ordinal(
    events: DataFrame, logged_ordinals: DataFrame | None = None, max_gap: int = 1000
) -> DataFrame:
    """Return rows whose ID matches no searched ordinal. If no such ordinal exists, a rerun would duplicate the event.

    IDs are one-way hashes, so ordinals are recovered by brute force. Each signature's search bound is its event count
    plus ``max_gap`` to allow for missing events. The count is derived from stored rows and ``logged_ordinals``, the
    optional ``(signature, ordinal)`` rows observed in logs. Each match extends the search to ``max_gap`` past that
    ordinal. ``ordinals_tried`` reports how many were searched. ``verdict`` is ``disproved`` when logs bound the
    ordinals, making the search exhaustive, and ``unproven`` otherwise.
    """
    with temporary_folder(events.sparkSession, "ordinals") as temp_dir:
        checkpoint = partial(materialize, within=temp_dir)
        first_pass = checkpoint(
            events.withColumn("ordinal", recover_ordinal(COMMON_ORDINALS))
        )
        size = F.expr("greatest(count(*), max(ordinal) + 1) AS size")
        sizes = first_pass.groupBy("signature").agg(
            size, F.expr("'unproven' AS verdict")
        )
        if logged_ordinals is not None:
            sizes = sizes.union(
                logged_ordinals.selectExpr("signature", "ordinal + 1", "'disproved'")
            )
        bound = F.expr(f"greatest(max(size) + {max_gap}, {COMMON_ORDINALS}) AS bound")
        bounds = sizes.groupBy("signature").agg(
            bound, F.expr("min(verdict) AS verdict")
        )
        unresolved = first_pass.filter("ordinal IS NULL").selectExpr(
            "* EXCEPT (ordinal)", f"{COMMON_ORDINALS}L AS tried"
        )
        unresolved = skew_join(unresolved, bounds, ["signature"])
        while True:
            unresolved, metrics = save_with_metrics(
                checkpoint, unresolved, open="count_if(tried < bound)"
            )
            if not metrics["open"]:
                return materialize(
                    unresolved.select(
                        *events.columns, F.expr("tried AS ordinals_tried"), "verdict"
                    )
                )
            matches = checkpoint(
                _search_ordinal_range(unresolved.filter("tried < bound"))
            )
            new_bounds = matches.groupBy("signature").agg(
                F.expr(f"max(ordinal) + 1 + {max_gap} AS further")
            )
            remaining = skew_join(
                unresolved.join(matches, "event_id", "left_anti"),
                new_bounds,
                ["signature"],
                "left",
            )
            unresolved = remaining.withColumns(
                {"tried": F.col("bound"), "bound": F.greatest("bound", "further")}
            )
            unresolved = unresolved.drop("further")


def _search_ordinal_range(events: DataFrame) -> DataFrame:
    """Return the event IDs generated by an ordinal in ``[tried, bound)``, with the matching ``ordinal``."""
    ranges = events.select("signature", "event_name", "tried", "bound").distinct()
    blocks = ranges.selectExpr(
        "*", f"explode(sequence(tried, bound - 1, {_ORDINALS_PER_ROW})) AS first"
    )
    # There are few rows but each is expensive, so prevent AQE from coalescing them into a single partition.
    repartitioned = blocks.repartition(
        int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "signature",
        "first",
    )
    ordinals_sql = f"explode(sequence(first, least(first + {_ORDINALS_PER_ROW}, bound) - 1)) AS ordinal"
    candidates = repartitioned.selectExpr(
        "signature", "event_name", ordinals_sql
    ).withColumn("event_id", event_id())
    targets = events.select("event_id", "signature", "event_name")
    return candidates.join(
        F.broadcast(targets) if fits_broadcast(targets) else targets,
        targets.columns,
        "left_semi",
    )


def find_id_divergence(backfill_events: DataFrame, live_events: DataFrame) -> DataFrame:
    """Find log lines assigned different ordinals by the two indexers, which causes duplicates in a shared store."""
    join_keys = ["signature", "log_index", "program_id", "event_name"]
    backfill = backfill_events.selectExpr(
        *join_keys, "ordinal AS backfill_ordinal", "event_id AS backfill_id"
    )
    live = live_events.selectExpr(
        *join_keys, "ordinal AS live_ordinal", "event_id AS live_id"
    )
    mismatches = backfill.join(live, join_keys).filter(
        "backfill_ordinal != live_ordinal"
    )
    return mismatches.select(
        *join_keys, "backfill_ordinal", "live_ordinal", "backfill_id", "live_id"
    )


def reconcile_queue(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Find (signature, event name) pairs whose queue message count differs from their stored live row count."""
    published = (
        messages.filter("record_key IS NOT NULL")
        .select("topic", "partition_no", "record_offset", "record_key")
        .distinct()
        .selectExpr("record_key AS signature", "topic AS event_name", "NULL AS slot")
    )
    counts = (
        published.union(events.select("signature", "event_name", "slot"))
        .groupBy("signature", "event_name")
        .agg(
            F.expr("count_if(slot IS NULL) AS messages"),
            F.expr("count(slot) AS stored_rows"),
            F.expr("count_if(slot = 0) AS live_rows"),
        )
    )
    finding_sql = """CASE WHEN stored_rows = 0 THEN 'not_stored' WHEN messages = 0 THEN 'not_published'
                      WHEN messages > live_rows THEN 'extra_messages' ELSE 'missing_messages' END"""
    return counts.filter("messages != live_rows").withColumn(
        "finding", F.expr(finding_sql)
    )
