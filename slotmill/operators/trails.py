"""Temporal reachability over an edge list ``(source, target, time)``, along paths with non-decreasing timestamps.

The earliest path to a node need not be the shortest, and either may be needed to extend the search. Each node
therefore keeps the Pareto frontier of its arrivals over time and hops. Only new arrivals are expanded, until none
remain. Paths consist of legs, which start as single edges and may later become multi-hop shortcuts along a chain.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.sql_text import literal
from slotmill.operators.evaluation import (
    cached,
    checkpoint,
    with_fixed_partitioning,
    materialize,
    save_with_metrics,
)
from slotmill.operators.joins import BROADCAST_BYTES, BYTES_PER_ENTRY, skew_join
from slotmill.operators.ordered import running_max
from slotmill.session import bind_to_session


def compute_temporal_reachability(
    edges: DataFrame, origin: str, patience: int = 20
) -> DataFrame:
    """Return ``(node, first_reached, min_hops)`` for every node reachable from ``origin`` by a time-respecting path.

    There is no hop limit. If the search takes more than ``patience`` iterations, the graph has long chains,
    which are then shortcut in a logarithmic number of steps.
    """
    spark = edges.sparkSession
    from_origin = f"source = {literal(origin)}"
    legs = edges.filter(f"target != source AND target != {literal(origin)}").selectExpr(
        "source", "target", "time AS departs", "time AS arrives", "1L AS length"
    )
    with temporary_folder(spark, "trails") as temp_dir, cached(legs):
        loop_session = with_fixed_partitioning(legs, legs.count()).sparkSession
        initial_arrivals = legs.filter(from_origin).selectExpr(
            "target AS node", "length AS hops", "arrives AS time", "true AS is_new"
        )
        arrivals, new_arrival_metrics = _keep_unbeaten(initial_arrivals)
        for iteration in count(1):
            if not new_arrival_metrics["bytes"]:
                break
            sources = bind_to_session(spark, arrivals).withColumnRenamed(
                "node", "source"
            )
            if iteration == patience:
                # Shortcut legs start further upstream, so expand all arrivals and the origin again.
                legs = _shortcut_chains(legs, temp_dir)
                expanded = skew_join(legs, sources, ["source"], "left")
            elif new_arrival_metrics["bytes"] <= BROADCAST_BYTES:
                expanded = bind_to_session(loop_session, legs).join(
                    F.broadcast(sources.filter("is_new")), "source"
                )
            else:
                expanded = skew_join(legs, sources.filter("is_new"), ["source"])
            candidates = expanded.filter(
                f"departs >= time OR {from_origin}"
            ).selectExpr(
                "target AS node",
                "coalesce(hops, 0) + length AS hops",
                "arrives AS time",
                "true AS is_new",
            )
            arrivals, new_arrival_metrics = _keep_unbeaten(
                candidates.union(arrivals.withColumn("is_new", F.lit(False)))
            )
    arrivals_by_node = bind_to_session(spark, arrivals).groupBy("node")
    return arrivals_by_node.agg(
        F.expr("min(time) AS first_reached"), F.expr("int(min(hops)) AS min_hops")
    )


def _keep_unbeaten(arrivals: DataFrame) -> tuple[DataFrame, dict]:
    """Checkpoint the Pareto-optimal arrivals, and report the size of the new ones as the ``bytes`` metric.

    An arrival is kept if it is earlier than all those at the same node with fewer hops. The window sees one row per
    hop count, regardless of the node's in-degree.
    """
    earliest = arrivals.groupBy("node", "hops").agg(
        F.expr("min(time) AS time"),
        F.expr("NOT min(time) <=> min(if(is_new, NULL, time)) AS is_new"),
    )
    fewer_hops_window = "PARTITION BY node ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    flagged = earliest.selectExpr(
        "*", f"time >= min(time) OVER ({fewer_hops_window}) AS beaten"
    )
    new_bytes_sql = f"sum(if(is_new, octet_length(node) + {2 * BYTES_PER_ENTRY}, 0))"
    return save_with_metrics(
        checkpoint,
        flagged.filter("beaten IS NOT TRUE").drop("beaten"),
        bytes=new_bytes_sql,
    )


def _shortcut_chains(legs: DataFrame, steps: str) -> DataFrame:
    """Shortcut chains by pointer jumping: extend each leg leaving a chain node back to that node's predecessor.

    A chain node is one whose incoming legs all have the same source and length. Of those that arrive in time for an
    outgoing leg, the last to depart dominates the others, so this adds no legs and preserves reachability. It repeats
    until no leg grows. A leg whose length exceeds the total number of legs comes from an unreachable cycle and is
    dropped.
    """
    save = partial(materialize, within=steps)
    legs, graph_metrics = save_with_metrics(save, legs.distinct(), legs="count(*)")
    while True:
        is_chain_node = F.expr(
            "min(struct(source, length)) = max(struct(source, length)) AS one_way"
        )
        chain_nodes = (
            legs.groupBy("target").agg(is_chain_node).filter("one_way").select("target")
        )
        incoming = skew_join(legs, chain_nodes, ["target"], "left_semi").selectExpr(
            "target AS node",
            "arrives AS time",
            "NULL AS leg",
            "struct(departs, source, length) AS way",
        )
        outgoing = legs.selectExpr(
            "source", "departs", "struct(target, arrives, length)", "NULL"
        )
        matched = running_max(
            incoming.union(outgoing), ["node"], ["time", "leg"], "way", steps
        ).filter("leg IS NOT NULL")
        # Drop legs that leave a chain node before any incoming leg arrives, since no path can use them.
        flagged = skew_join(
            matched,
            chain_nodes.selectExpr("target AS node", "true AS is_passage"),
            ["node"],
            "left",
        )
        extended = flagged.filter("way IS NOT NULL OR is_passage IS NULL").selectExpr(
            "coalesce(way.source, node) AS source",
            "leg.target",
            "coalesce(way.departs, time) AS departs",
            "leg.arrives",
            "leg.length + coalesce(way.length, 0) AS length",
            "way IS NOT NULL AS grew",
        )
        legs, step_metrics = save_with_metrics(
            save,
            extended.filter(f"length <= {graph_metrics['legs']}"),
            grown="count_if(grew)",
        )
        if not step_metrics["grown"]:
            return legs
