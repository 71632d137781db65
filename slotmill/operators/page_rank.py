"""PageRank over an edge list ``(source, target)``.

The adjacency lists are built and partitioned once, with those of high-degree nodes split into chunks. After that only
scores are shuffled. A node's score is the sum of its incoming contributions plus a uniform share of the remaining rank
mass, so one sum per iteration, observed while checkpointing, replaces a separate pass over the dangling nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.operators.evaluation import (
    cached,
    checkpoint,
    with_fixed_partitioning,
    materialize,
    save_with_metrics,
)
from slotmill.operators.joins import skew_join


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    targets_per_row: int = 50_000,
) -> DataFrame:
    """Return ``(node, score, in_degree, out_degree)``, ignoring duplicate edges and self-loops."""
    spark = edges.sparkSession
    with temporary_folder(spark, "page-rank") as temp_dir:
        edges = materialize(
            edges.filter("source != target").select("source", "target").distinct(),
            temp_dir,
        )
        nodes, graph_metrics = save_with_metrics(
            materialize,
            _assign_node_ids(edges),
            nodes="greatest(count(*), 1)",
            edges="coalesce(sum(out_degree), 0)",
            has_hubs=f"max(out_degree) > {targets_per_row}",
        )
        join_keys = ["id", "piece"] if graph_metrics["has_hubs"] else ["id"]
        adjacency = materialize(
            _build_adjacency(edges, nodes, damping, targets_per_row), temp_dir
        )
        adjacency = with_fixed_partitioning(adjacency, graph_metrics["edges"])
        adjacency = adjacency.repartition(
            int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *join_keys,
        )
        inflow, base_score = (
            nodes.selectExpr("id", "0D AS inflow").limit(0),
            1 / graph_metrics["nodes"],
        )
        with cached(adjacency):
            for _ in range(iterations):
                next_inflow = _compute_next_inflow(
                    adjacency, join_keys, inflow, base_score
                )
                inflow, inflow_metrics = save_with_metrics(
                    checkpoint, next_inflow, total="coalesce(sum(inflow), 0)"
                )
                base_score = (1 - inflow_metrics["total"]) / graph_metrics["nodes"]
    return nodes.join(inflow, "id", "left").selectExpr(
        "node", _score_sql(base_score), "in_degree", "out_degree"
    )


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Compute each node's degrees and assign it a numeric ID.

    Numeric IDs are far cheaper to shuffle and compare than names. They are stable once materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, sends)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("count_if(NOT sends) AS in_degree"),
        F.expr("count_if(sends) AS out_degree"),
    )
    return degrees.withColumn("id", F.monotonically_increasing_id())


def _build_adjacency(
    edges: DataFrame, nodes: DataFrame, damping: float, targets_per_row: int
) -> DataFrame:
    """Return each source node's ``targets`` in bounded chunks, with the ``share`` of its score sent to each target."""
    sources = skew_join(
        edges, nodes.selectExpr("node AS source", "id", "out_degree"), ["source"]
    )
    return (
        skew_join(
            sources, nodes.selectExpr("node AS target", "id AS target_id"), ["target"]
        )
        .groupBy(
            "id",
            F.expr(
                f"pmod(xxhash64(target_id), ceil(out_degree / {targets_per_row})) AS piece"
            ),
        )
        .agg(
            F.expr(f"{damping!r}D / max(out_degree) AS share"),
            F.expr("collect_list(target_id) AS targets"),
        )
    )


def _score_sql(base_score: float) -> str:
    return f"{base_score!r}D + coalesce(inflow, 0) AS score"


def _compute_next_inflow(
    adjacency: DataFrame, join_keys: list[str], inflow: DataFrame, base_score: float
) -> DataFrame:
    if "piece" in join_keys:
        replicated_inflow = inflow.join(
            adjacency.filter("piece > 0").select(*join_keys), "id"
        )
        inflow = inflow.selectExpr("*", "0L AS piece").union(replicated_inflow)
    sources = adjacency.join(inflow.hint("shuffle_hash"), join_keys, "left").selectExpr(
        "*", _score_sql(base_score)
    )
    contributions = sources.selectExpr(
        "explode(targets) AS id", "share * score AS flow"
    )
    return contributions.groupBy("id").agg(F.expr("sum(flow) AS inflow"))
