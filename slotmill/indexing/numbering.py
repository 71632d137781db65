"""Assignment of event ordinals within a transaction, from which event ids are derived.

A backfill numbers events per program, while the live indexer numbers them across all programs. Unknown payloads get no
ordinal, but bodies that fail to decode do. Ids therefore do not depend on decoding, and jobs decode only what they use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import match_definitions
from slotmill.functions.ids import event_id, recover_ordinal
from slotmill.functions.logs import payloads_sql
from slotmill.functions.times import timestamp_literal
from slotmill.indexing.transactions import filter_successful
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import fits_broadcast
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.store import BACKFILL, LIVE

ARRIVAL_ORDER = ("notification_id", "ordinal")
COMMON_ORDINALS = 12


def match_backfill_events(
    signatures: DataFrame, documents: DataFrame, catalog: Catalog, run_time: datetime
) -> DataFrame:
    """Return the events of each row in ``signatures`` for its ``program_ids``, deduplicated by ``event_id``.

    Programs that share a prefix and an event name can produce the same id; the row with the lowest program id is kept.
    All steps after the join reuse the partitioning by signature, so no further shuffle is needed.
    """
    listed_transactions = filter_successful(documents).join(
        signatures.select("signature", "program_ids"), "signature"
    )
    payloads = listed_transactions.select(
        "signature",
        "slot",
        "program_ids",
        F.coalesce("block_time", timestamp_literal(run_time)).alias("event_time"),
        F.inline("payloads"),
    )
    matched = (
        match_definitions(payloads, catalog)
        .filter("array_contains(program_ids, program_id)")
        .drop("program_ids")
    )
    ordinal_window = Window.partitionBy("signature", "program_id").orderBy("log_index")
    numbered = matched.withColumn("ordinal", F.row_number().over(ordinal_window) - 1)
    events = numbered.withColumns({"event_id": event_id(), "origin": F.lit(BACKFILL)})
    return first_per_key(events, ["signature", "ordinal", "event_name"], ["program_id"])


def match_live_events(notifications: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the events of successful notifications, including redeliveries, numbered by log line and then program.

    The feed has no slot or block time, so events get slot 0 and their arrival time. Matching and numbering use per-row
    array functions, which avoid a shuffle and, unlike window functions, work on streaming DataFrames.
    """
    # Inline the catalog: as a column, it would be copied into every input row of the generator.
    definition_bucket_sql = (
        f"{catalog.buckets_sql()}[cast(conv(left(p.discriminator, 2), 16, 10) AS int)]"
    )
    matches_sql = f"""flatten(transform({payloads_sql("logs")}, p -> transform(
        filter({definition_bucket_sql}, d -> d.discriminator = p.discriminator),
        d -> named_struct('log_index', p.log_index, 'body', p.body, 'definition', d))))"""
    successful = notifications.filter("err IS NULL")
    numbered = successful.selectExpr(
        "notification_id",
        "signature",
        "received_at",
        f"posexplode({matches_sql}) AS (ordinal, m)",
    )
    return numbered.selectExpr(
        "* EXCEPT (m, received_at)",
        "m.log_index",
        "m.body",
        "m.definition.*",
        "0L AS slot",
        "received_at AS event_time",
        f"'{LIVE}' AS origin",
    ).withColumn("event_id", event_id())


def with_ordinal(events: DataFrame, ordinal_limit: int) -> DataFrame:
    """Add the ``ordinal`` each stored id was derived from, or null if no value below ``ordinal_limit`` matches.

    Most ordinals are small and are recovered per row. The remaining rows mostly belong to a few long transactions,
    so their candidate ids are computed once per transaction and event name, then joined back.
    """
    first_pass = events.withColumn(
        "ordinal", recover_ordinal(min(ordinal_limit, COMMON_ORDINALS))
    )
    if ordinal_limit <= COMMON_ORDINALS:
        return first_pass
    first_pass = materialize(first_pass)
    unresolved = first_pass.filter("ordinal IS NULL").drop("ordinal")
    # These rows are few but expensive, so set the partition count explicitly to stop AQE coalescing them into one task.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    event_keys = (
        unresolved.select("signature", "event_name")
        .distinct()
        .repartition(num_partitions, "signature")
    )
    candidates = event_keys.withColumn(
        "ordinal", F.expr(f"explode(sequence({COMMON_ORDINALS}, {ordinal_limit - 1}))")
    )
    candidate_ids = candidates.withColumn("event_id", event_id())
    if fits_broadcast(unresolved_ids := unresolved.select("event_id")):
        candidate_ids = candidate_ids.join(
            F.broadcast(unresolved_ids), "event_id", "left_semi"
        )
    # Spark's size estimate ignores the exploded rows, so force a sort-merge join to avoid broadcasting them.
    second_pass = unresolved.join(
        candidate_ids.hint("merge"), ["event_id", "signature", "event_name"], "left"
    )
    return first_pass.filter("ordinal IS NOT NULL").unionByName(second_pass)
