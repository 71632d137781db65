"""Tests for k-NN classification: accuracy on held-out labels, and scores against a brute-force reference."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slotmill.llm import plans
from slotmill.llm.neighbours import score_texts, train_knn_model
from slotmill.llm.terms import FAMILIES, count_terms
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import documents, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_quality_scores_plan_is_accurate_on_held_out_labels(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    predictions = {
        row[0]: row for row in rows(plans.quality_scores(spark, str(tmp_path)))
    }
    assert len(predictions) == 10_000
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (0.5 <= row[2] <= 1)
        for row in predictions.values()
    )
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]][3])
        for row in labels
        if is_held_out(row["doc_id"])
    )
    assert (
        confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 100 * confusion_matrix[1, 0]
    )


def test_scores_match_weighted_nearest_neighbour_vote(spark, texts):
    texts = [*texts, *["the same text, to make ties"] * 9]
    df = with_conflicting_columns(documents(spark, texts))
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(len(texts) + 50)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    labels_df = create_local_dataframe(spark, label_rows, LABELS_SCHEMA)
    model = train_knn_model(
        df.union(df), labels_df, "quality", neighbours=3, max_examples=180
    )
    assert len(model.examples) == 180

    def compute_expected_score(text):
        (features,) = next(model.vocabulary.blocks(pa.array([(text or "").encode()])))
        if (norm := np.linalg.norm(features @ model.axes)) < 1e-12:
            return model.labels.mean()
        vector = np.round(2048 * features @ model.axes / norm).astype(int)
        similarities = [int(vector @ example.astype(int)) for example in model.examples]
        neighbours = [
            (sim, label)
            for sim, label in zip(similarities, model.labels)
            if sim >= sorted(similarities)[-3]
        ]
        return sum(sim * label for sim, label in neighbours) / sum(
            sim for sim, _ in neighbours
        )

    expected = [
        (doc_id, "a.b", float(compute_expected_score(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        score_texts(df.repartition(3), model, keep=["doc_id", "a.b", "Score"]).drop(
            "similarity"
        ),
        expected,
    )


def test_handles_empty_labels_or_documents(spark):
    df = documents(spark, [None, "", "some words"])
    labels_df = create_local_dataframe(spark, [(0, 1)], LABELS_SCHEMA)
    assert_rows_equal(
        score_texts(df, train_knn_model(df, labels_df.limit(0), "quality")).select(
            "score"
        ),
        [(0.5,)] * 3,
    )
    assert_rows_equal(
        score_texts(df.limit(0), train_knn_model(df.limit(0), labels_df, "quality")), []
    )


def test_count_terms_separates_feature_families():
    row_indices, terms, counts = count_terms(
        pa.array([b" ab cd ab cd AB\n", b"", b"ab"])
    )

    def get_counts(row: int, family: str) -> dict[int, int]:
        family_terms = FAMILIES[family]
        return {
            family_terms.index(int(t)): c
            for r, t, c in zip(row_indices, terms, counts)
            if r == row and int(t) in family_terms
        }

    assert sorted(get_counts(0, "word").values()) == [2, 3] and sorted(
        get_counts(0, "shape").values()
    ) == [1, 4]
    assert get_counts(0, "repeat") == {0: 3, 4: 1, 5: 1} and get_counts(
        2, "repeat"
    ) == {0: 1}
    assert [get_counts(row, "length") for row in range(3)] == [{3: 1}, {0: 1}, {1: 1}]
