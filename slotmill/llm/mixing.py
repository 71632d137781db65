"""Weighted data mixing by hierarchical allocation of a token budget over domains, languages and sources.

Each node splits its budget among its children by weight. A child's allocation is capped at its capacity, and the
excess is redistributed to its siblings. A shortfall propagates to an ancestor's siblings only once those are all at
capacity. Each leaf then repeats its documents for as many full epochs as its budget allows, and samples the remainder
from the start of one more epoch, ordered by a seeded hash.

The size of the tree depends on the recipe, not on the data. The cutoff for each leaf's partial epoch is found with
histograms over the hash, so no leaf is sorted and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.llm.columns import WORD_PATTERN, nested_literal, named, text_column
from slotmill.operators.evaluation import materialize

# Wildcard that matches any null or unlisted language or source.
OTHER = "*"
HISTOGRAM_BITS = 10
_RANK_BITS = 63

type Leaf = tuple[str, str, str]


@dataclass(frozen=True)
class Domain:
    """Sampling weights for a domain and for its languages and sources. Weights are relative to sibling nodes."""

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Recipe:
    """The target mixture. The token budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus total.

    Each leaf contributes at most ``max_epochs`` times its token count. Each source belongs to exactly one domain.
    """

    domains: Mapping[str, Domain]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        sources = [
            source for domain in self.domains.values() for source in domain.sources
        ]
        if len(set(sources)) < len(sources):
            raise ValueError("A source may belong to one domain only.")
        weights = [weight for path in self.leaves().values() for weight in path]
        if min(self.tokens or 0, self.corpus_share, self.max_epochs, *weights) < 0:
            raise ValueError("Weights, budgets and epochs must not be negative.")

    def leaves(self) -> dict[Leaf, tuple[float, float, float]]:
        """Map each ``(domain, language, source)`` leaf to the weights along its path from the root."""
        return {
            (name, language, source): (domain.weight, language_weight, source_weight)
            for name, domain in self.domains.items()
            for language, language_weight in domain.languages.items()
            for source, source_weight in domain.sources.items()
        }

    def allocate(
        self, budget: int, available_tokens: Mapping[Leaf, int]
    ) -> dict[Leaf, int]:
        """Allocate an integer token count to each leaf. Counts sum to the budget unless it exceeds total capacity."""
        weights = self.leaves()
        limits = {
            leaf: int(available_tokens.get(leaf, 0) * self.max_epochs)
            for leaf in weights
            if min(weights[leaf]) > 0
        }

        def allocate_subtree(
            subtree_budget: int, leaves: list[Leaf], level: int
        ) -> dict[Leaf, int]:
            if len(leaves) == 1:
                return {leaves[0]: min(subtree_budget, limits[leaves[0]])}
            children: dict[str, list[Leaf]] = {}
            for leaf in leaves:
                children.setdefault(leaf[level], []).append(leaf)
            child_budgets = _allocate_budget(
                subtree_budget,
                {
                    name: Fraction(str(weights[child_leaves[0]][level]))
                    for name, child_leaves in children.items()
                },
                {
                    name: sum(limits[leaf] for leaf in child_leaves)
                    for name, child_leaves in children.items()
                },
            )
            allocations = (
                allocate_subtree(child_budgets[name], child_leaves, level + 1)
                for name, child_leaves in children.items()
            )
            return {
                leaf: tokens
                for allocation in allocations
                for leaf, tokens in allocation.items()
            }

        return dict.fromkeys(weights, 0) | allocate_subtree(budget, list(limits), 0)


@dataclass(frozen=True)
class MixtureColumns:
    """Input column names for mixing. If ``tokens`` is not set, the word count is used as the token count."""

    key: str = "doc_id"
    text: str = "text"
    language: str = "lang"
    source: str = "source"
    tokens: str | None = None

    def token_count(self) -> Column:
        """Return each row's token count, treating null or negative counts as zero."""
        count = (
            named(self.tokens)
            if self.tokens
            else F.regexp_count(text_column(self.text), F.lit(WORD_PATTERN))
        )
        return F.greatest(count.cast("bigint"), F.lit(0))

    def identity(self) -> Column:
        return F.xxhash64(named(self.key), text_column(self.text))


@dataclass(frozen=True)
class Quota:
    """A leaf's available tokens and allocation: ``epochs`` full passes, plus documents ranked up to ``last_rank``."""

    supply: int
    budget: int
    epochs: int
    last_rank: int


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: a recipe resolved into per-leaf quotas for a specific corpus."""

    recipe: Recipe
    fields: MixtureColumns
    quotas: Mapping[Leaf, Quota]

    def domain(self) -> Column:
        """Return each row's domain, or null if the row matches no leaf."""
        return nested_literal([leaf[0] for leaf in self.quotas], "array<string>")[
            _leaf_index(self.recipe, self.fields)
        ]

    def select(self, documents: DataFrame, epoch_col: str = "epoch") -> DataFrame:
        """Emit each row once per epoch it is sampled in. Adds or replaces ``epoch_col`` with the zero-based epoch."""
        leaf_index = _leaf_index(self.recipe, self.fields)
        full_epochs = nested_literal(
            [quota.epochs for quota in self.quotas.values()], "array<int>"
        )[leaf_index]
        last_rank = nested_literal(
            [quota.last_rank for quota in self.quotas.values()], "array<bigint>"
        )[leaf_index]
        num_copies = full_epochs + (
            _epoch_rank(self.recipe.seed, full_epochs, self.fields.identity())
            <= last_rank
        ).cast("int")
        return documents.withColumn(
            epoch_col,
            F.explode(
                F.transform(F.array_repeat(F.lit(0), num_copies), lambda _, i: i)
            ),
        )


def plan_mixture(
    documents: DataFrame, recipe: Recipe, columns: MixtureColumns = MixtureColumns()
) -> Mixture:
    """Count tokens per leaf, allocate the budget, and find the rank cutoff for each leaf's partial epoch.

    Documents are never split, so each leaf samples the shortest prefix in rank order that meets its budget. A very
    long document can therefore push its leaf over budget. Rows with the same key and text have the same rank and are
    sampled together. Null or empty text has zero tokens and is sampled by rank like any other row. Null keys get no
    special handling. A null or unlisted language or source maps to ``OTHER``. Rows that match no leaf, or a
    zero-weight leaf, are never sampled. Empty input produces an empty mixture. The result is independent of
    partitioning.
    """
    leaves = list(recipe.leaves())
    projected_df = documents.select(
        _leaf_index(recipe, columns).alias("leaf"),
        columns.identity().alias("identity"),
        columns.token_count().alias("tokens"),
    )
    with temporary_folder(documents.sparkSession, "mixing") as temp_dir:
        token_counts_df = materialize(projected_df, temp_dir)
        totals = dict(token_counts_df.groupBy("leaf").sum("tokens").collect())
        available_tokens = [
            totals.get(leaf_index, 0) for leaf_index in range(len(leaves))
        ]
        budget = (
            int(recipe.corpus_share * sum(totals.values()))
            if recipe.tokens is None
            else recipe.tokens
        )
        leaf_budgets = list(
            recipe.allocate(budget, dict(zip(leaves, available_tokens))).values()
        )
        epoch_splits = [
            divmod(tokens, available or 1)
            for tokens, available in zip(leaf_budgets, available_tokens)
        ]
        epochs = [full_epochs for full_epochs, _ in epoch_splits]
        rank = _epoch_rank(
            recipe.seed,
            nested_literal(epochs, "array<int>")[F.col("leaf")],
            F.col("identity"),
        )
        rank_cutoffs = _find_rank_cutoffs(
            token_counts_df.withColumn("rank", rank),
            [remainder for _, remainder in epoch_splits],
        )
    return Mixture(
        recipe,
        columns,
        dict(
            zip(
                leaves, map(Quota, available_tokens, leaf_budgets, epochs, rank_cutoffs)
            )
        ),
    )


def _allocate_budget(
    budget: int, weights: Mapping[str, Fraction], limits: Mapping[str, int]
) -> dict[str, int]:
    """Split a budget by weight within limits, lowest limit-to-weight ratio first so that excess is redistributed."""
    allocations = {}
    remaining_weight = sum(weights.values())
    for name in sorted(weights, key=lambda name: (limits[name] / weights[name], name)):
        allocations[name] = min(
            limits[name], round(budget * weights[name] / remaining_weight)
        )
        budget -= allocations[name]
        remaining_weight -= weights[name]
    return allocations


def _leaf_index(recipe: Recipe, columns: MixtureColumns) -> Column:
    """Return the index of each row's leaf in the recipe, or null if none matches."""

    def lookup_with_fallback(mapping: Column, col_name: str) -> Column:
        return F.coalesce(mapping[named(col_name).cast("string")], mapping[OTHER])

    leaf_indices: dict[str, dict[str, int]] = {}
    for index, (_, language, source) in enumerate(recipe.leaves()):
        leaf_indices.setdefault(source, {})[language] = index
    return lookup_with_fallback(
        lookup_with_fallback(
            nested_literal(leaf_indices, "map<string, map<string, int>>"),
            columns.source,
        ),
        columns.language,
    )


def _epoch_rank(seed: int, epoch: Column, row_hash: Column) -> Column:
    """Return a deterministic, hash-based rank that orders rows within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), epoch, row_hash), 64 - _RANK_BITS
    )


def _find_rank_cutoffs(ranked_df: DataFrame, token_targets: list[int]) -> list[int]:
    """Return the smallest rank at which each leaf's cumulative token count meets its target, or -1 if the target is 0.

    Each pass builds a histogram over the remaining rank range and narrows the search to the bin where the target is
    reached. Only one row per leaf is collected to the driver.
    """
    search_states = [
        {"low": 0, "high": (1 << _RANK_BITS) - 1 if target else -1, "need": target}
        for target in token_targets
    ]
    shift = _RANK_BITS
    while any(state["low"] < state["high"] for state in search_states):
        shift = max(0, shift - HISTOGRAM_BITS)
        state = nested_literal(
            search_states, "array<struct<low: bigint, high: bigint, need: bigint>>"
        )[F.col("leaf")]
        histogram_df = (
            ranked_df.filter(F.col("rank").between(state.low, state.high))
            .groupBy("leaf", F.shiftright("rank", shift))
            .agg(
                F.sum("tokens").alias("tokens"),
                F.min("rank").alias("low"),
                F.max("rank").alias("high"),
            )
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("low")
        ) - F.col("tokens")
        for row in (
            histogram_df.withColumn("need", state.need - preceding_tokens)
            .filter("need BETWEEN 1 AND tokens")
            .collect()
        ):
            search_states[row.leaf] = {
                "low": row.low,
                "high": row.high,
                "need": row.need,
            }
    return [state["high"] for state in search_states]
