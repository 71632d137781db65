"""Text scoring with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

The first pass computes document frequencies over the full corpus to select and weight the vocabulary. The top singular
vectors of the labelled examples define the latent space, and the example embeddings are broadcast. The second pass
computes the dot product of each document with every example, one block at a time. Vectors are quantized to integers,
so cosine similarities are exact and scores are independent of partitioning. Text is never shuffled.

Scores depend only on the text. Null text is treated as empty, and empty text is embedded using only its length
feature. Text is never truncated, and duplicate rows get the same score. Columns not listed in ``keep`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_values, share, slice_batches
from slotmill.llm.columns import utf8_column, named
from slotmill.llm.terms import FAMILIES, NUM_TERMS, count_terms
from slotmill.operators.ranking import first_per_key

pickle_module_by_value(__name__)

MAX_EXAMPLES = 8192
_BLOCK_ROWS = 256
# L2 norm of a quantized vector. Dot products stay below 2^24, where float32 represents integers exactly.
_QUANTIZATION_SCALE = 2048
# L2 norm of each term family in a feature vector, so that the many word features do not dominate the others.
_FAMILY_WEIGHTS = {"word": 1.0, "shape": 1.0, "repeat": 1.0, "length": 0.25}


@dataclass(frozen=True)
class Vocabulary:
    """The selected term ids in ascending order, with their inverse document frequencies."""

    terms: np.ndarray
    weights: np.ndarray

    def blocks(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        """Yield square-root-scaled TF-IDF vectors, one row per text, in blocks of bounded size."""
        term_to_column = np.full(NUM_TERMS, len(self.terms))
        term_to_column[self.terms] = np.arange(len(self.terms))
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = texts.slice(start, _BLOCK_ROWS)
            rows, terms, counts = count_terms(block)
            features = np.zeros((len(block), len(self.terms) + 1))
            features[rows, term_to_column[terms]] = counts
            features = np.sqrt(features[:, :-1] * self.weights)
            for name, family in FAMILIES.items():
                family_columns = slice(
                    *np.searchsorted(self.terms, [family.start, family.stop])
                )
                features[:, family_columns] = _normalize_rows(
                    features[:, family_columns], _FAMILY_WEIGHTS[name]
                )
            yield features


@dataclass(frozen=True)
class KnnModel:
    """A fitted k-NN model: the LSA projection matrix and the embeddings of the labelled examples."""

    vocabulary: Vocabulary
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, features: np.ndarray) -> np.ndarray:
        """Return the scores and nearest-neighbour similarities for a block of TF-IDF vectors."""
        if not len(self.labels):
            return np.tile([[0.5], [0.0]], len(features))
        similarities = _quantize(features @ self.axes) @ self.examples.T
        kth_index = max(0, len(self.labels) - self.neighbours)
        thresholds = np.partition(similarities, kth_index, axis=1)[:, kth_index].clip(
            min=1
        )
        rows, neighbour_ids = np.nonzero(similarities >= thresholds[:, None])
        total_weight = np.bincount(
            rows, similarities[rows, neighbour_ids], len(features)
        )
        positive_weight = np.bincount(
            rows,
            similarities[rows, neighbour_ids] * self.labels[neighbour_ids],
            len(features),
        )
        scores = np.where(
            total_weight > 0,
            positive_weight / total_weight.clip(min=1),
            self.labels.mean(),
        )
        return np.stack(
            [scores, (similarities.max(axis=1) / _QUANTIZATION_SCALE**2).clip(-1, 1)]
        )


def score_texts(
    documents: DataFrame,
    model: KnnModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1, and the ``similarity`` to the nearest example.

    The score is the mean label of the k nearest examples, weighted by cosine similarity. Ties with the k-th neighbour
    are included. If no example has a positive similarity, the score falls back to the mean of all labels, or to 0.5
    if the model has no examples.
    """
    broadcast_model = share(documents.sparkSession, model)

    def score_batch(texts: pa.BinaryArray) -> np.ndarray:
        return np.hstack(
            [
                broadcast_model.value.vote(block)
                for block in broadcast_model.value.vocabulary.blocks(texts)
            ]
        )

    return map_values(
        documents,
        utf8_column(text_col),
        keep,
        score_batch,
        "score double, similarity double",
    )


def train_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    neighbours: int = 15,
    dimensions: int = 48,
    terms_per_family: int = 768,
    max_examples: int = MAX_EXAMPLES,
) -> KnnModel:
    """Fit a k-NN model on the documents labelled 0 or 1 in ``labels``. Other labels and null keys are ignored.

    At most ``max_examples`` examples are sampled, by key hash. Multiple labels for the same key are averaged, and
    documents are deduplicated by key.
    """
    vocabulary = build_vocabulary(documents, text_col, terms_per_family)
    valid_labels_df = labels.select(
        named(key_col).alias("key"), named(label_col).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    texts_df = documents.select(
        named(key_col).alias("key"), utf8_column(text_col).alias("text")
    )
    grouped_by_key = valid_labels_df.unionByName(
        texts_df.select("key").dropna(), allowMissingColumns=True
    ).groupBy("key")
    mean_labels_df = grouped_by_key.agg(
        F.avg("label").alias("label"), F.expr("any(label IS NULL) AS has_text")
    ).dropna()
    sampled_labels_df = (
        mean_labels_df.filter("has_text")
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_examples)
    )

    def vectorize_batch(texts: pa.BinaryArray) -> list[list[bytes]]:
        return [
            [
                row.tobytes()
                for block in vocabulary.blocks(texts)
                for row in block.astype("<f2")
            ]
        ]

    features_df = map_values(
        texts_df.join(F.broadcast(sampled_labels_df), "key"),
        F.col("text"),
        ["key", "label"],
        vectorize_batch,
        "row binary",
    )
    sample = (
        first_per_key(features_df, ["key"], ["row"])
        .select("row", "label")
        .toArrow()
        .sort_by("row")
    )
    matrix = np.frombuffer(b"".join(sample["row"].to_pylist()), "<f2").reshape(
        len(sample), len(vocabulary.terms)
    )
    matrix = matrix.astype(np.float64)
    components = (
        np.linalg.eigh(matrix.T @ matrix)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(matrix))]
        .copy()
    )
    return KnnModel(
        vocabulary,
        components,
        _quantize(matrix @ components),
        sample["label"].to_numpy(),
        neighbours,
    )


def build_vocabulary(
    documents: DataFrame, text_col: str, terms_per_family: int
) -> Vocabulary:
    """Select each family's top terms by document frequency over the full corpus, breaking ties by lowest term id."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_TERMS, np.int64)
        for chunk in slice_batches(
            batches, lambda batch: pc.binary_length(batch["text"])
        ):
            doc_freqs += np.bincount(count_terms(chunk["text"])[1], minlength=NUM_TERMS)
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["term", "holders"]
        )

    partial_counts_df = documents.select(
        utf8_column(text_col).alias("text")
    ).mapInArrow(count_doc_freqs, "term bigint, holders bigint")
    # Safe to collect: the result has at most NUM_TERMS rows.
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_TERMS, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    top_terms = [
        family.start + np.argsort(-doc_freqs[family], kind="stable")[:terms_per_family]
        for family in FAMILIES.values()
    ]
    terms = np.intersect1d(np.concatenate(top_terms), np.flatnonzero(doc_freqs))
    return Vocabulary(
        terms, 1 + np.log(doc_freqs[FAMILIES["length"]].sum() / doc_freqs[terms])
    )


def _normalize_rows(rows: np.ndarray, target_norm: float) -> np.ndarray:
    return rows * (
        target_norm / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-9)
    )


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return _normalize_rows(vectors, _QUANTIZATION_SCALE).round().astype(np.float32)
