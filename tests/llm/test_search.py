"""Tests for top-k vector search against a brute-force reference."""

import math
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotmill.llm import plans, search
from slotmill.llm.batches import share
from slotmill.llm.search import ColumnarVectors, survivors, search_top_k, top_k
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    def score(left, right):
        dot_product = sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )
        return max(-(2**63), min(2**63 - 1, dot_product))

    results = []
    for query_id, vector in queries.items():
        ranked = sorted(
            (-score(vector, candidate), vec_id)
            for vec_id, candidate in candidates.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_nearest_vectors_plan_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{data_root}/sf0.1/embeddings.parquet'"
    )
    result = plans.nearest_vectors(spark, str(data_root / "sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(result, connection.sql(plans.NEAREST_VECTORS_SQL).fetchall())


@pytest.mark.parametrize(
    "spread",
    [0.001, 1, 1e5, 1e200],
    ids=["ties", "usual", "beyond doubles", "beyond longs"],
)
@pytest.mark.parametrize("batch_rows", [400, 30])
def test_search_is_exact_regardless_of_candidate_order(spread, batch_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 37))
    vectors = dict(
        enumerate(
            (
                (centres[np.arange(400) % 40] + rng.normal(size=(400, 37)) / 20)
                * spread
            ).tolist()
        )
    )
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 400, 57)}
    query_table, candidate_table = (
        pa.table({"id": list(by_id), "vector": list(by_id.values())})
        for by_id in (queries, vectors)
    )
    batches = candidate_table.take(rng.permutation(400)).to_batches(batch_rows)
    actual = [
        tuple(row.values())
        for batch in search_top_k(query_table, batches, 3, 1024, True)
        for row in batch.to_pylist()
    ]
    assert actual == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(queries, vectors, 3)
    ]


def test_skips_remaining_dimensions_of_pruned_candidates():
    values = np.random.default_rng(1).integers(-99, 100, size=(64, 200)).astype(float)
    values[: search.DIMENSIONS_PER_STEP] *= 10
    values[:, 0] *= 3
    query = ColumnarVectors.of(np.arange(1), values[:, :1].copy())
    candidates = ColumnarVectors.of(np.arange(200), values)
    self_score = (query.values**2).sum()
    # Any candidate still being scored would accumulate these NaNs, after which no bound could prune it.
    candidates.values[1:, :, 1:] = np.nan
    _, remaining_candidates, scores = survivors(
        query, candidates, np.array([self_score])
    )
    assert remaining_candidates.tolist() == [0] and scores.tolist() == [self_score]


def test_prunes_most_pairs_before_final_dimensions(data_root, monkeypatch):
    def survivors_spy(queries, candidates, thresholds):
        """Count the pairs that reach the final step in a separate pass, then delegate to `survivors`."""
        truncated = [
            replace(side, values=side.values[:-1]) for side in (queries, candidates)
        ]
        unpruned_counts.append(len(survivors(*truncated, thresholds)[0]))
        return survivors(queries, candidates, thresholds)

    monkeypatch.setattr(search, "survivors", survivors_spy)
    embeddings = pq.read_table(
        data_root / "sf0.1/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = embeddings.rename_columns(["id", "vector"])
    unpruned_counts = []
    query_table = vectors.take(np.arange(0, len(vectors), 100))
    search_top_k(query_table, vectors.to_batches(), 10, 1024, True)
    assert sum(unpruned_counts) < search.COMPACTION_THRESHOLD * len(query_table) * len(
        vectors
    )


def test_handles_invalid_and_duplicate_rows_across_blocks(spark):
    valid_vectors = {
        vec_id: [vec_id % 3 / 2, -0.25, vec_id % 5 / 8] for vec_id in range(-5, 30)
    } | {30: [], 31: [2.0]}
    invalid_rows = [
        (40, None),
        (41, [1.0, None]),
        (42, [math.nan]),
        (43, [-math.inf]),
        (None, [9.0]),
        (0, [9.0]),
    ]
    records = [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows]
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, "vec_id long, embedding array<float>")
    )
    assert_rows_equal(
        top_k(df, df, 4, block_components=30),
        brute_force_top_k(valid_vectors, valid_vectors, 4),
    )


def test_broadcasts_only_bounded_query_blocks(spark, monkeypatch):
    block_sizes = []
    monkeypatch.setattr(
        search,
        "share",
        lambda session, block: block_sizes.append(len(block)) or share(session, block),
    )
    queries = {vec_id: [1.0, vec_id / 4] for vec_id in range(-3, 4)}
    candidates = {vec_id: [vec_id % 4 / 2] * vec_id for vec_id in range(40)}
    dfs = (
        create_local_dataframe(
            spark, by_id.items(), "vec_id long, embedding array<float>"
        )
        for by_id in (queries, candidates)
    )
    assert_rows_equal(
        top_k(*dfs, 2, block_components=6), brute_force_top_k(queries, candidates, 2)
    )
    assert block_sizes == [3, 3, 1]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_local_dataframe(
        spark, [(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>"
    )
    assert_rows_equal(
        top_k(df.limit(1), df, skip_own=False),
        [(0, 1, 0, 1 << 20), (0, 2, 1, -(1 << 20))],
    )
    assert rows(top_k(df, df.limit(0))) == rows(top_k(df.limit(0), df)) == []
