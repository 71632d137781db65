"""Exact top-k inner product search with columnar branch and bound.

Queries are split into blocks of bounded size. One block at a time is broadcast, and each task scans its own candidates
against it, so both sides can be of any size and no vector is replicated per block. Within a task, vectors use a
columnar layout with one row per dimension, and scores are accumulated a few dimensions at a time. The contribution of
the remaining dimensions is bounded by the product of the two residual norms. Pairs whose upper bound is below the
query's k-th best score are pruned, and the rest are compacted (based on de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data", 2002).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import share
from slotmill.llm.columns import named
from slotmill.operators.evaluation import materialize, save_with_metrics
from slotmill.operators.ordered import number_rows
from slotmill.operators.ranking import first_per_key, top_per_group
from slotmill.session import scratch_folder

pickle_module_by_value(__name__)

# Per-block limits on the number of queries and on the number of vector components or results.
BLOCK_QUERIES, BLOCK_COMPONENTS = 1 << 16, 1 << 22
DIMENSIONS_PER_STEP = 8
# Maximum number of queries and candidates whose partial scores are held in memory at once.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 256, 1024
# Sparse scoring costs more per pair than a dense matrix product, so until the fraction of surviving pairs drops to
# this threshold, compaction only removes candidates that have been pruned for every query.
COMPACTION_THRESHOLD = 0.3
_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id bigint, rank int, candidate_id bigint, score bigint"


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``(query_id, rank, candidate_id, score)``.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``, so scores are exact, saturating at 64 bits.
    Ties go to the smaller id. With ``skip_own``, the candidate with the same id as the query is excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = queries.sparkSession
    result_folder = scratch_folder(spark, "top-k")
    with temporary_folder(spark, "search") as temp_folder:
        save = partial(materialize, within=temp_folder)
        valid_candidates = _select_valid_vectors(candidates, key, vector, scale)
        # Check for duplicates using only the ids. If there are none, the candidate vectors need no shuffle.
        if (
            candidates.groupBy(named(key).cast("bigint").alias("id"))
            .count()
            .filter("count > 1")
            .take(1)
        ):
            valid_candidates = save(first_per_key(valid_candidates, ["id"], ["vector"]))
        valid_queries = first_per_key(
            _select_valid_vectors(queries, key, vector, scale), ["id"], ["vector"]
        )
        valid_queries, metrics = save_with_metrics(
            save, valid_queries, rows="count(*)", width="max(size(vector))"
        )
        block_rows = max(
            1, min(BLOCK_QUERIES, block_components // max(k, metrics["width"] or 0))
        )
        for block in _blocks(valid_queries, metrics["rows"], block_rows, temp_folder):
            broadcast = share(spark, block.toArrow())
            matches = valid_candidates.mapInArrow(
                lambda batches: search_top_k(
                    broadcast.value,
                    _split_batches(batches, block_rows),
                    k,
                    scale,
                    skip_own,
                ),
                "query_id bigint, candidate_id bigint, score bigint",
            )
            ranked = top_per_group(
                matches,
                ["query_id"],
                [F.desc("score"), "candidate_id"],
                k,
                "candidate_id",
                "rank",
            )
            ranked.write.parquet(result_folder, mode="append")
            broadcast.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(result_folder)


def _blocks(
    queries: DataFrame, num_queries: int, block_rows: int, folder: str
) -> Iterator[DataFrame]:
    """Split the queries, ordered by id, into blocks of at most ``block_rows`` rows."""
    if num_queries <= block_rows:
        yield queries
        return
    numbered = materialize(number_rows(queries, [], ["id"], folder), folder)
    for offset in range(0, num_queries, block_rows):
        yield numbered.filter(
            F.col("position").between(offset + 1, offset + block_rows)
        ).select("id", "vector")


def _split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _select_valid_vectors(
    rows: DataFrame, key: str, vector: str, scale: float
) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double") * scale) < math.inf
    )
    projected = rows.select(
        named(key).cast("bigint").alias("id"), named(vector).alias("vector")
    )
    return projected.filter(F.isnotnull("id") & is_finite)


@dataclass(frozen=True)
class ColumnarVectors:
    """Vectors sorted by id. ``values[step]`` has one row per dimension; ``rest[step]`` holds the residual norms."""

    ids: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, by_dimension: np.ndarray) -> ColumnarVectors:
        values = by_dimension.reshape(
            len(by_dimension) // DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP, len(ids)
        )
        suffix_norms = np.sqrt(
            np.einsum("sdv,sdv->sv", values, values)[::-1].cumsum(axis=0)[::-1]
        )
        # Add a margin so that rounding errors never make an upper bound too low.
        residual_norms = (
            np.vstack([suffix_norms[1:], np.zeros(len(ids))]) + 1e-5 * suffix_norms[0]
        )
        return cls(ids, values, residual_norms, suffix_norms[0])

    def __getitem__(self, part: slice) -> ColumnarVectors:
        return ColumnarVectors(
            self.ids[part],
            self.values[:, :, part],
            self.rest[:, part],
            self.norms[part],
        )


class _TopKCandidates:
    """The running top-k for a group of queries, stored as three rows: query index, candidate id and score."""

    def __init__(self, queries: ColumnarVectors, k: int, skip_own: bool):
        self.queries = queries
        self.k = k
        self.skip_own = skip_own
        self.best = np.empty((3, 0), np.int64)
        self.kth_scores = np.full(len(queries.ids), -np.inf)
        self.kth_ids = np.zeros(len(queries.ids), np.int64)
        self.seen = 0

    def challenge(self, candidates: ColumnarVectors) -> None:
        """Update the top-k in chunks of increasing size, so pruning thresholds are high before the large chunks."""
        start = 0
        while start < len(candidates.ids):
            chunk = candidates[
                start : start + min(CANDIDATES_AT_ONCE, max(self.seen, 2 * self.k))
            ]
            start, self.seen = start + len(chunk.ids), self.seen + len(chunk.ids)
            # If all ids in the chunk exceed the k-th best candidate's id they lose ties, so require a higher score.
            query_idx, candidate_idx, sums = survivors(
                self.queries, chunk, self.kth_scores + (chunk.ids[0] > self.kth_ids)
            )
            if len(query_idx):
                scores = _compute_exact_scores(
                    self.queries, chunk, query_idx, candidate_idx, sums
                )
                self._admit(np.stack([query_idx, chunk.ids[candidate_idx], scores]))

    def found(self) -> pa.RecordBatch:
        query_idx, candidate_id, score = self.best
        return pa.record_batch(
            {
                "query_id": self.queries.ids[query_idx],
                "candidate_id": candidate_id,
                "score": score,
            }
        )

    def _admit(self, matches: np.ndarray) -> None:
        best = np.hstack(
            [
                self.best,
                (
                    matches[:, self.queries.ids[matches[0]] != matches[1]]
                    if self.skip_own
                    else matches
                ),
            ]
        )
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        query_idx, kth_ids, kth_scores = best[:, ranks == self.k - 1]
        self.kth_ids[query_idx], self.kth_scores[query_idx] = kth_ids, kth_scores
        self.best = best[:, ranks < self.k]


def search_top_k(
    queries: pa.Table,
    candidates: Iterable[pa.RecordBatch],
    k: int,
    scale: float,
    skip_own: bool,
) -> Iterator[pa.RecordBatch]:
    """Return each query's top ``k`` from candidate batches in any order. Both inputs have ``id`` and ``vector``.

    Thresholds carry over between batches, so pruning becomes more effective as the scan progresses.
    """
    vectors = queries["vector"].combine_chunks()
    width = DIMENSIONS_PER_STEP * math.ceil(
        vectors.value_lengths().to_numpy().max(initial=1) / DIMENSIONS_PER_STEP
    )
    with np.errstate(over="ignore", invalid="ignore"):
        values = _quantize(vectors, width, scale)
        # Bounds tighten fastest when the dimensions with the largest sum of squares come first.
        order = np.argsort(-np.einsum("dv,dv->d", values, values))
        query_vectors = ColumnarVectors.of(queries["id"].to_numpy(), values[order])
        starts = range(0, len(queries), QUERIES_AT_ONCE)
        groups = [
            _TopKCandidates(query_vectors[start : start + QUERIES_AT_ONCE], k, skip_own)
            for start in starts
        ]
        for batch in candidates:
            ordered = batch.sort_by("id")
            candidate_vectors = ColumnarVectors.of(
                ordered["id"].to_numpy(),
                _quantize(ordered["vector"], width, scale)[order],
            )
            for group in groups:
                group.challenge(candidate_vectors)
    return (group.found() for group in groups)


def _quantize(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Quantize to one row per dimension. No query is longer than ``width``, so truncation does not affect scores."""
    truncated = (
        pc.list_slice(vectors, 0, width)
        if (vectors.value_lengths().to_numpy() > width).any()
        else vectors
    )
    padded = np.zeros((len(vectors), width))
    has_value = np.arange(width) < truncated.value_lengths().to_numpy()[:, None]
    padded[has_value] = truncated.flatten().cast(pa.float64(), False)
    padded *= scale
    return np.floor(padded, out=padded).T


def survivors(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices and scores of pairs that meet their query's threshold. Overflowed bounds prune nothing."""
    steps = iter(range(len(queries.values)))
    partial_scores = np.zeros((len(queries.ids), len(candidates.ids)))
    active_idx = np.arange(len(candidates.ids))
    for step in steps:
        partial_scores += (
            queries.values[step].T @ candidates.values[step][:, active_idx]
        )
        keep = ~(
            partial_scores
            + np.outer(queries.rest[step], candidates.rest[step][active_idx])
            < thresholds[:, None]
        )
        if not (is_active := keep.any(axis=0)).all():
            partial_scores = partial_scores[:, is_active]
            keep = keep[:, is_active]
            active_idx = active_idx[is_active]
        if np.count_nonzero(keep) <= COMPACTION_THRESHOLD * keep.size:
            break
    (query_idx, column_idx), sums = np.nonzero(keep), partial_scores[keep]
    candidate_idx = active_idx[column_idx]
    for step in steps:
        sums += np.einsum(
            "dp,dp->p",
            queries.values[step][:, query_idx],
            candidates.values[step][:, candidate_idx],
        )
        keep = ~(
            sums + queries.rest[step][query_idx] * candidates.rest[step][candidate_idx]
            < thresholds[query_idx]
        )
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        sums = sums[keep]
    return query_idx, candidate_idx, sums


def _compute_exact_scores(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    query: np.ndarray,
    candidate: np.ndarray,
    sums: np.ndarray,
):
    """Return integer scores. Doubles are exact below 2^53, so pairs that may exceed that are recomputed as integers."""
    is_exact = queries.norms[query] * candidates.norms[candidate] < 2.0**52
    scores = np.where(is_exact, sums, 0).astype(np.int64)
    for pair in np.flatnonzero(~is_exact):
        left = queries.values[:, :, query[pair]].flat
        right = candidates.values[:, :, candidate[pair]].flat
        scores[pair] = min(
            _LONG.max,
            max(_LONG.min, sum(map(operator.mul, map(int, left), map(int, right)))),
        )
    return scores
