"""Tests for corpus mixing against hand-computed token budgets and a reference sampler that sorts each leaf."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slotmill.llm import plans, presets
from slotmill.llm.mixing import OTHER, Domain, MixtureColumns, Recipe, plan_mixture
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, get_final_plan, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

DOMAIN_TREE = {
    "web": Domain(1, {"en": 1, "de": 1}, {"a": 3, "b": 1}),
    "books": Domain(1, {"en": 1}, {"c": 1}),
}


@pytest.mark.parametrize(
    ("supplies", "budgets"),
    [
        ([999, 999, 999, 999, 999], [150, 50, 150, 50, 400]),
        ([10, 999, 999, 999, 999], [20, 180, 150, 50, 400]),
        ([10, 10, 999, 999, 999], [20, 20, 270, 90, 400]),
        ([10, 10, 0, 30, 999], [20, 20, 0, 60, 700]),
        ([10, 10, 0, 30, 100], [20, 20, 0, 60, 200]),
    ],
    ids=["plenty", "short source", "short language", "short domain", "short corpus"],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(supplies, budgets):
    recipe = Recipe(DOMAIN_TREE, max_epochs=2)
    assert (
        list(recipe.allocate(800, dict(zip(recipe.leaves(), supplies))).values())
        == budgets
    )


def test_mixed_corpus_plan_fills_leaf_budgets_in_seeded_epoch_order(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    ranks_col = F.expr(
        "transform(array(0, 1, 2), e -> shiftrightunsigned(xxhash64(42, e, xxhash64(doc_id, text)), 1))"
    )
    df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", "source", ranks_col
    )
    domain_by_source = {source: domain for domain, _, source in presets.RECIPE.leaves()}
    docs_by_leaf = defaultdict(list)
    for doc_id, text, language, source, ranks in rows(df):
        docs_by_leaf[domain_by_source[source], language, source].append(
            (doc_id, len(text.encode().split()), ranks)
        )
    available_tokens = {
        leaf: sum(tokens for _, tokens, _ in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    budgets = presets.RECIPE.allocate(
        int(0.8 * sum(available_tokens.values())), available_tokens
    )
    assert sum(budgets.values()) == int(0.8 * sum(available_tokens.values()))
    expected = []
    for leaf, docs in docs_by_leaf.items():
        for epoch in range(3):
            for _, doc_id, tokens in sorted(
                (ranks[epoch], doc_id, tokens) for doc_id, tokens, ranks in docs
            ):
                expected += [(doc_id, *leaf, epoch, tokens)] * (budgets[leaf] > 0)
                budgets[leaf] -= tokens
    assert {row[4] for row in expected} == {0, 1}
    result = plans.mixed_corpus(spark, data_dir)
    assert_rows_equal(result, expected)
    assert "Exchange" not in get_final_plan(result)


def test_handles_nulls_duplicates_and_unlisted_categories(spark):
    tree = {
        "all": Domain(1, {OTHER: 1}, {OTHER: 1, "banned": 0}),
        "strict": Domain(1, {"en": 1}, {"s": 1}),
    }
    records = [
        (None, "a b c", None, None),
        (1, None, "xx", "new"),
        *[(2, "d e f", "en", "s")] * 2,
    ]
    records += [(3, "g", "en", "banned"), (4, "h", "fr", "s")]
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, DOCUMENTS_SCHEMA)
    )
    mixed_df = plan_mixture(df, Recipe(tree, tokens=13, max_epochs=2)).select(df)
    assert len(mixed_df.columns) == len(df.columns)
    assert Counter(rows(mixed_df.select("doc_id", "epoch"))) == {
        (doc_id, epoch): copies
        for doc_id, copies in ((None, 1), (1, 1), (2, 2))
        for epoch in (0, 1)
    }
    assert rows(plan_mixture(df.limit(0), Recipe(tree)).select(df.limit(0))) == []


def test_skewed_leaf_meets_budget_regardless_of_partitioning(spark):
    def sample_doc_ids(num_partitions, seed):
        ids_df = spark.range(20_000, numPartitions=num_partitions)
        df = ids_df.selectExpr(
            "id AS doc_id", "'' AS text", "'en' AS lang", "'c' AS source", "2 AS n"
        )
        mixture = plan_mixture(
            df, Recipe(DOMAIN_TREE, tokens=999, seed=seed), MixtureColumns(tokens="n")
        )
        return sorted(rows(mixture.select(df).select("doc_id")))

    baseline = sample_doc_ids(1, seed=0)
    assert len(baseline) == 500 and baseline == sample_doc_ids(
        5, seed=0
    ) != sample_doc_ids(5, seed=1)


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="one domain"):
        Recipe({"x": DOMAIN_TREE["web"], "y": DOMAIN_TREE["web"]})
    with pytest.raises(ValueError, match="negative"):
        Recipe({"x": Domain(1, {"en": -1}, {"a": 1})})
