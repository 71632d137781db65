"""Tests for quality metrics against a pure-Python reference, and the standard policy against labelled documents."""

import re
from collections import Counter

import pytest

from slotmill.llm import plans, quality
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, get_final_plan, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_verdicts_plan_matches_reference_counts(spark, folder, texts):
    result = plans.quality_verdicts(spark, folder)
    assert result.dtypes[:6] == [(name, "bigint") for name in COUNT_COLUMNS]
    assert result.dtypes[6:8] == [("base_failed", "boolean"), ("kept", "boolean")]
    actual = sorted(rows(result))
    assert [row[1:6] for row in actual] == [
        expected_quality_counts(text) for text in texts
    ]
    for _, n_words, _, _, _, n_repeat_words, base_failed, kept, *_ in actual:
        assert base_failed == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        ) and not (base_failed and kept)


def test_counts_repeated_ngrams_and_duplicate_lines_exactly(spark):
    passage = prose(1, 30)
    texts = [
        "a " * 8,
        "a " * 9,
        "a b " * 5,
        "ab c d e f g h i a bc d e f g h i",
        "x\nx\n \n \nx \nx\r\nx",
    ]
    texts += [f"{passage} {prose(2, 40_000)} {passage}", "again " * 60_000]
    metrics_df = quality.compute_quality_metrics(documents(spark, texts))
    assert_rows_equal(
        metrics_df.select(*COUNT_COLUMNS),
        [(doc_id, *expected_quality_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_standard_policy_keeps_clean_and_drops_low_quality_documents(spark, data_root):
    verdicts_df = plans.quality_verdicts(spark, str(data_root / "sf0.01")).filter(
        "NOT base_failed"
    )
    labelled_df = verdicts_df.join(
        spark.read.parquet(str(data_root / "sf0.01/labels.parquet")), "doc_id"
    )
    confusion_matrix = Counter(rows(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 200 and confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]


def test_policies_and_ablations_require_only_metrics(spark):
    records = [(0, 9), (1, 5), (1, 7), (6, 100), (4, 50), (256, 30)]
    metrics_df = create_local_dataframe(
        spark, records, "failure_bits long, n_words long"
    )
    kept_counts = [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in (quality.BASE, quality.STRICT)
    ]
    assert kept_counts == [3, 1]
    expected = [
        ("too_short", 1, 2, 2, 12, 0, 0),
        ("repeated_passages", 2, 1, 0, 0, 4, 4),
    ]
    assert_rows_equal(
        quality.compute_rule_ablations(metrics_df),
        [*expected, ("symbol_heavy", 4, 2, 1, 50, 0, 2)],
    )


def test_filter_preserves_rows_and_computes_metrics_once_without_python_udfs(spark):
    clean_row = (None, prose(3, 60), None, None)
    low_quality_rows = [
        (1, text, "en", "a")
        for text in (None, "", prose(4, 60).upper(), prose(5, 60).replace(" ", " | "))
    ]
    df = with_conflicting_columns(
        create_local_dataframe(
            spark, [clean_row, clean_row, *low_quality_rows], DOCUMENTS_SCHEMA
        ).repartition(2)
    )
    filtered_df = quality.filter_by_policy(df)
    assert filtered_df.columns == df.columns and [
        row[:4] for row in rows(filtered_df)
    ] == [clean_row, clean_row]
    plan = get_final_plan(filtered_df)
    assert (
        "Python" not in plan and "Arrow" not in plan and plan.count("array_join(") == 1
    )
    assert rows(quality.filter_by_policy(df.limit(0))) == []
    assert (
        rows(
            quality.compute_rule_ablations(quality.compute_quality_metrics(df.limit(0)))
        )
        == []
    )


def test_rejects_rules_with_duplicate_failure_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(documents(spark, []), quality.BASE.rules * 2)
