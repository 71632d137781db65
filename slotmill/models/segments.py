"""Segment wallets by transfer behaviour to separate hubs, bots and casual users.

Runs k-means over the distinct feature vectors, each weighted by its wallet count. Each iteration is a single Spark
aggregation that covers several seeded runs at once and collects only their centroids. Sampling is hash-based and sums
use decimals, so the result does not depend on partitioning.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.operators.evaluation import (
    with_fixed_partitioning,
    materialize,
    save_with_metrics,
)

FEATURE_COLUMNS = ("sent_count", "received_count", "counterparties")
# A run has converged when an iteration lowers its cost by less than this fraction.
TOLERANCE = 1e-3
_NUM_RUNS = 8

Centres = list[list[float]]


def compute_wallet_features(transfers: DataFrame) -> DataFrame:
    """Count each wallet's sent transfers, received transfers and distinct counterparties (excluding itself)."""
    legs = transfers.selectExpr(
        "stack(2, sender, receiver, true, receiver, sender, false) AS (wallet, other, pays)"
    )
    return legs.groupBy("wallet").agg(
        F.expr("count_if(pays) AS sent_count"),
        F.expr("count_if(NOT pays) AS received_count"),
        F.expr("count(DISTINCT nullif(other, wallet)) AS counterparties"),
    )


def segment_wallets(transfers: DataFrame, segments: int = 5) -> DataFrame:
    """Return :func:`compute_wallet_features` with a ``segment`` column, numbered from least to most active.

    Counts are scaled with ``ln(1 + x)`` for clustering.
    """
    wallets = materialize(compute_wallet_features(transfers))
    points, metrics = save_with_metrics(
        materialize,
        wallets.groupBy(*FEATURE_COLUMNS).agg(F.expr("count(*) weight")),
        rows="count(*)",
    )
    points = with_fixed_partitioning(points, metrics["rows"])
    centroids = (
        _fit_kmeans(points, _init_centres(points, segments)) if metrics["rows"] else []
    )
    return _assign_clusters(wallets, [sorted(centroids, key=sum)]).select(
        *wallets.columns, "segment"
    )


def _assign_clusters(points: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return one row per point and ``run``, with the nearest centroid as ``segment`` and its squared ``distance``."""
    distance_sql = " + ".join(
        f"pow(log1p({feature}) - centre[{axis}], 2)"
        for axis, feature in enumerate(FEATURE_COLUMNS)
    )
    runs_array = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    return (
        points.select("*", F.posexplode(runs_array).alias("run", "centres"))
        .selectExpr("*", f"transform(centres, centre -> {distance_sql}) AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "int(array_position(distances, distance) - 1) AS segment",
        )
    )


def _init_centres(points: DataFrame, num_clusters: int) -> list[Centres]:
    """Choose initial centroids with k-means++, sampling points in proportion to weight times squared distance."""
    runs: list[Centres] = [[] for _ in range(_NUM_RUNS)]
    vector_sql = (
        f"array({', '.join(f'log1p({feature})' for feature in FEATURE_COLUMNS)})"
    )
    for draw in range(num_clusters):
        uniform_sql = f"(shiftrightunsigned(xxhash64(run, {draw}, {', '.join(FEATURE_COLUMNS)}), 11) + 1) / pow(2, 53)"
        sample_sql = f"min(struct(-ln({uniform_sql}) / (weight * coalesce(distance, 1)), {vector_sql} AS place)).place"
        candidates = _assign_clusters(points, runs).filter("NOT distance <=> 0")
        for run, centroid in (
            candidates.groupBy("run").agg(F.expr(sample_sql)).collect()
        ):
            runs[run].append(centroid)
    return runs


def _fit_kmeans(points: DataFrame, runs: list[Centres]) -> Centres:
    """Iterate Lloyd's algorithm until every run converges, and return the centroids of the lowest-cost run."""

    def weighted_sum_sql(expr: str) -> str:
        return f"double(sum(weight * cast({expr} AS decimal(15,9))))"

    means_sql = ", ".join(
        f"{weighted_sum_sql(f'log1p({feature})')} / sum(weight)"
        for feature in FEATURE_COLUMNS
    )
    active, converged = [(math.inf, centroids) for centroids in runs], []
    while active:
        clusters = _assign_clusters(
            points, [centroids for _, centroids in active]
        ).groupBy("run", "segment")
        stats = sorted(
            clusters.agg(
                F.expr(f"array({means_sql}) AS mean"),
                F.expr(f"{weighted_sum_sql('distance')} AS cost"),
            ).collect()
        )
        previous_costs, active = [cost for cost, _ in active], []
        for run, previous_cost in enumerate(previous_costs):
            run_stats = [row for row in stats if row.run == run]
            cost = sum(row.cost for row in run_stats)
            (active if cost < previous_cost * (1 - TOLERANCE) else converged).append(
                (cost, [row.mean for row in run_stats])
            )
    return min(converged)[1]
