"""Wallet graph analytics. Each transfer is a directed edge from sender to receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.operators.components import connected_components
from slotmill.operators.joins import skew_join
from slotmill.operators.page_rank import page_rank
from slotmill.operators.trails import compute_temporal_reachability


def _build_edges(transfers: DataFrame) -> DataFrame:
    return transfers.selectExpr(
        "sender AS source", "receiver AS target", "event_time AS time"
    )


def cluster_wallets(transfers: DataFrame) -> DataFrame:
    """Cluster wallets into connected components, using each component's smallest address as its ``cluster_id``."""
    members = connected_components(_build_edges(transfers)).selectExpr(
        "node AS wallet", "component AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    return skew_join(members, cluster_sizes, ["cluster_id"]).select(
        "wallet", "cluster_id", "cluster_size"
    )


def compute_pagerank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each wallet's PageRank ``score`` and degrees. Repeated transfers count as a single edge."""
    return page_rank(_build_edges(transfers), iterations, damping).withColumnRenamed(
        "node", "wallet"
    )


def trace_funds(transfers: DataFrame, source: str) -> DataFrame:
    """Find wallets that funds from ``source`` could reach in any token, with earliest arrival time and minimum hops."""
    return compute_temporal_reachability(
        _build_edges(transfers.filter("amount > 0")), source
    ).withColumnRenamed("node", "wallet")
