"""Compare skew-safe operators with reference implementations, forcing large-input code paths on small inputs."""

import operator
import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from slotmill.operators import joins, trails
from slotmill.operators.bloom import build_bloom_filter, probe_bloom_filter
from slotmill.operators.components import connected_components
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.operators.ordered import (
    fill_forward,
    number_rows,
    number_runs,
    running_sum,
    with_neighbour,
    with_previous,
)
from slotmill.operators.page_rank import page_rank
from slotmill.operators.ranking import first_per_key, top_per_group
from slotmill.operators.trails import compute_temporal_reachability
from slotmill.session import overridden
from tests import expected
from tests.comparing import assert_rows_equal, get_final_plan, rows

ORDERED_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY id)"


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a DataFrame with a hot key on two thirds of its rows, sparse values, and runs spanning several blocks."""
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 > 0, 5, id % 11) AS key",
        "if(id % 997 < 2 AND id > 500, id, NULL) AS rare",
        "if(id BETWEEN 600 AND 2000, 0, pmod(hash(id), 2)) AS label",
    )


def test_rows_are_numbered_across_blocks(skewed):
    expected_df = skewed.selectExpr(
        "*", f"row_number() {ORDERED_WINDOW_SQL}", "count(*) OVER (PARTITION BY key)"
    )
    assert_rows_equal(number_rows(skewed, ["key"], ["id"]), rows(expected_df))


@pytest.mark.parametrize(
    "keys, window", [(["key"], ORDERED_WINDOW_SQL), ([], "OVER (ORDER BY id)")]
)
def test_runs_are_numbered_across_blocks(skewed, keys, window):
    flagged_df = skewed.selectExpr(
        "*", f"if(label = lag(label) {window}, 0, 1) AS opens"
    )
    expected_df = flagged_df.selectExpr("* EXCEPT (opens)", f"sum(opens) {window}")
    assert_rows_equal(
        number_runs(skewed, keys, ["id"], "label", operator.eq), rows(expected_df)
    )


def test_running_sum_and_lag_span_blocks(skewed):
    expected_df = skewed.selectExpr(
        "*", f"sum(label) {ORDERED_WINDOW_SQL}", f"lag(id) {ORDERED_WINDOW_SQL}"
    )
    totals_df = running_sum(skewed, ["key"], ["id"], "label", "total")
    lagged_df = with_previous(totals_df, ["key"], ["id"], "previous")
    assert_rows_equal(
        lagged_df.withColumn("previous", F.col("previous.id")), rows(expected_df)
    )


def test_forward_fill_spans_all_null_blocks(skewed):
    expected_df = skewed.withColumn(
        "rare", F.expr(f"last(rare, true) {ORDERED_WINDOW_SQL}")
    )
    assert_rows_equal(fill_forward(skewed, ["key"], ["id"], "rare"), rows(expected_df))


@pytest.mark.parametrize("step, function", [(1, "lead"), (-1, "lag")])
def test_with_neighbour_matches_lead_and_lag(skewed, step, function):
    numbered_df = skewed.selectExpr("*", f"row_number() {ORDERED_WINDOW_SQL} AS number")
    expected_df = numbered_df.selectExpr("*", f"{function}(id) {ORDERED_WINDOW_SQL}")
    assert_rows_equal(
        with_neighbour(numbered_df, ["key"], "number", "id", step, "other"),
        rows(expected_df),
    )


@pytest.mark.parametrize("limit", [3, 1500, "key"])
def test_top_per_group_with_small_large_and_per_group_limits(skewed, limit):
    expected_df = skewed.selectExpr(
        "*", f"row_number() {ORDERED_WINDOW_SQL} AS place"
    ).filter(f"place <= {limit}")
    assert_rows_equal(
        top_per_group(skewed, ["key"], ["id"], limit, "id"), rows(expected_df)
    )


def test_first_per_key_deduplicates_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_final_plan(
        first_per_key(skewed, ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    spark, many_partitions, how
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    counts_df = skewed_df.filter("id < 20000").groupBy("key").count()
    joined_df = joins.skew_join(skewed_df, counts_df, ["key"], how)
    assert_rows_equal(joined_df, rows(skewed_df.join(counts_df, "key", how)))
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "SALTS", 1)
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, -1, id) AS key"
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, thresholds):
        assert "skew=true" in get_final_plan(
            joins.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("allowed_bytes, left", [(10_000, 10), (100, 1000)])
def test_prefilter_broadcasts_only_small_batches(
    spark, monkeypatch, allowed_bytes, left
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", allowed_bytes)
    assert (
        joins.prefilter_by_keys(
            spark.range(1000), spark.range(990, 1010), ["id"]
        ).count()
        == left
    )


def test_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "sha2(string(id), 256) AS key")
    probed_df = probe_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.filter("id < 50000"), "key"), "maybe"
    )
    hits = dict(rows(probed_df.groupBy(F.expr("id < 50000")).agg(F.count_if("maybe"))))
    assert hits[True] == 50_000 and hits[False] < 200


def test_connected_components_with_long_chains_across_partitions(spark):
    rng = random.Random(5)
    node_ids = [f"{rng.getrandbits(40):x}" for _ in range(900)] + ["", "é", "😀", "￮"]
    edges = [
        *zip(node_ids[:600], node_ids[1:601]),
        *((node_ids[601], target) for target in node_ids[602:800]),
    ]
    edges += [*zip(node_ids[800::2], node_ids[801::2]), ("alone", "alone"), edges[0]]
    components_df = connected_components(
        create_local_dataframe(
            spark, edges, "source string, target string"
        ).repartition(7)
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in expected.components(edges).items()
        ],
    )


def test_page_rank_with_hub_split_across_rows(spark):
    rng = random.Random(6)
    edges = [("hub", str(node)) for node in range(60)] + [
        (str(node), "hub") for node in range(0, 60, 7)
    ]
    edges += [(str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(100)]
    ranks_df = page_rank(
        create_local_dataframe(spark, edges, "source string, target string"),
        targets_per_row=8,
    )
    assert_rows_equal(ranks_df, expected.compute_page_ranks(edges))


@pytest.mark.parametrize("patience, nodes", [(20, 40), (2, 40), (1, 90)])
def test_temporal_reachability_respects_time_order(spark, monkeypatch, patience, nodes):
    monkeypatch.setattr("slotmill.operators.trails.BROADCAST_BYTES", 200)
    rng = random.Random(7)
    edges = [
        (str(rng.randrange(nodes)), str(rng.randrange(nodes)), rng.randrange(6))
        for _ in range(160)
    ]
    edges += [("0", str(node), 0) for node in range(1, nodes // 20)]
    reachable_df = compute_temporal_reachability(
        create_local_dataframe(spark, edges, "source string, target string, time int"),
        "0",
        patience,
    )
    assert_rows_equal(reachable_df, expected.trails(edges, "0"))


def test_chain_with_parallel_edges_converges_in_few_passes(spark, monkeypatch):
    spies = {
        name: Mock(wraps=getattr(trails, name))
        for name in ("_keep_unbeaten", "running_max")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(trails, name, spy)
    edges = [
        (str(hop), str(hop + 1), 2 * hop + delay)
        for hop in range(2000)
        for delay in (0, 3)
    ]
    reachable_df = compute_temporal_reachability(
        create_local_dataframe(spark, edges, "source string, target string, time int"),
        "0",
    )
    assert_rows_equal(
        reachable_df, [(str(hop), 2 * hop - 2, hop) for hop in range(1, 2001)]
    )
    assert sum(spy.call_count for spy in spies.values()) <= 40
    assert (
        reachable_df.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_temporal_reachability_handles_thousands_of_hops(spark):
    edges = [(str(hop), str(hop + 1), hop // 3) for hop in range(3000)] * 2
    edges += [
        ("0", "2000", 5000),
        ("0", "1000", 333),
        ("2500", "too early", 0),
        ("2500", "aside", 9000),
    ]
    edges += [("a", "b", 1), ("b", "c", 1), ("c", "a", 1)]
    reachable_df = compute_temporal_reachability(
        create_local_dataframe(spark, edges, "source string, target string, time int"),
        "0",
        3,
    )
    assert_rows_equal(reachable_df, expected.trails(edges, "0"))
