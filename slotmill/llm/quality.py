"""Rule-based quality filtering, with rule failures stored as a bitmask.

A single pass over the text records each document's metrics and sets one bit per failed rule. A policy is a versioned
mask over those bits, so changing the policy or running a rule ablation reads only the small metrics table. The module
uses only built-in Spark expressions and never shuffles text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.llm.columns import WORD_PATTERN, unique_column_name, named, text_column

WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
# Control characters and the Unicode replacement character, which indicate decoding errors.
INVALID_CHAR_PATTERN = r"[\x00-\x08\x0E-\x1F\uFFFD]"


@dataclass(frozen=True)
class Rule:
    """A predicate on a document's metrics struct. Stored bitmasks depend on ``bit``, so its meaning must not change."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """The rules used to reject documents in a given corpus version."""

    version: str
    rules: tuple[Rule, ...]

    def violations(self, failure_bits: Column) -> Column:
        """Mask ``failure_bits`` to the rules in this policy."""
        return failure_bits.bitwiseAND(sum({1 << rule.bit for rule in self.rules}))


BASE = Policy(
    "base-1",
    (
        Rule(0, "too_short", lambda m: m.n_words < 20),
        Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    ),
)
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        Rule(2, "symbol_heavy", lambda m: 100 * m.n_symbols > 25 * m.n_words),
        Rule(3, "mostly_repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
        Rule(4, "stuttering", lambda m: 100 * m.n_stutters > 30 * m.n_words),
        Rule(
            5,
            "mostly_capitals",
            lambda m: 2 * m.n_capitals > m.word_chars - m.n_non_letters,
        ),
        Rule(6, "mostly_non_letters", lambda m: 2 * m.n_non_letters > m.word_chars),
        Rule(7, "broken_encoding", lambda m: 100 * m.n_broken > 5 * m.word_chars),
    ),
)
STRICT = Policy(
    "strict-1",
    (
        *STANDARD.rules,
        Rule(8, "brief", lambda m: m.n_words < 50),
        Rule(
            9,
            "odd_word_length",
            lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
        ),
        Rule(10, "choppy_lines", lambda m: m.n_words < 4 * m.n_lines),
    ),
)
ALL_RULES = STRICT.rules


def compute_quality_metrics(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row, with the ``keep`` columns, the quality metrics and ``failure_bits``.

    Words are delimited by ASCII whitespace. All metrics are computed over the full text:

    - ``n_words``, ``word_chars``: number of words and total code points in those words
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once
    - ``n_stutters``: words identical to the previous word
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``, ``n_broken``: character counts by class

    Null or empty text has all-zero metrics, so it fails ``too_short``. Duplicate rows and null ids are preserved.
    A result column replaces a ``keep`` column of the same name. Empty input returns no rows.
    """
    metrics_col = unique_column_name(documents, "entry")
    metrics_df = _with_metrics(documents, text_col, metrics_col)
    added_cols = {*metrics_df.schema[metrics_col].dataType.names, "failure_bits"}
    passthrough_cols = [named(name) for name in keep if name.lower() not in added_cols]
    return metrics_df.select(
        *passthrough_cols,
        f"{metrics_col}.*",
        _failure_bits(F.col(metrics_col), rules).alias("failure_bits"),
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version. The metrics must have been computed with all the policy's rules."""
    return metrics_df.withColumns(
        {
            "kept": policy.violations(F.col("failure_bits")) == 0,
            "policy": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. Returns one row per rule with at least one failure.

    ``recovered_documents`` and ``recovered_words`` count what would pass if only that rule were removed.
    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all, or by any, of its
    ``failing_documents``. A rule with a nonzero ``always_with`` is redundant.
    """
    bitmask_counts_df = metrics_df.groupBy(
        policy.violations(F.col("failure_bits")).alias("bits")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    rule_masks = F.map_from_arrays(
        F.lit([rule.name for rule in policy.rules]),
        F.lit([1 << rule.bit for rule in policy.rules]).cast("array<bigint>"),
    )
    return (
        bitmask_counts_df.select("*", F.explode(rule_masks).alias("rule", "mask"))
        .filter("bits & mask != 0")
        .groupBy("rule", "mask")
        .agg(
            F.expr("sum(documents) AS failing_documents"),
            F.expr("sum(if(bits = mask, documents, 0)) AS recovered_documents"),
            F.expr("sum(if(bits = mask, words, 0)) AS recovered_words"),
            F.expr("bit_and(bits ^ mask) AS always_with"),
            F.expr("bit_or(bits ^ mask) AS ever_with"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass a policy, unchanged. Each row is evaluated independently, including duplicates."""
    metrics_col = unique_column_name(documents, "entry")
    violations = policy.violations(_failure_bits(F.col(metrics_col), policy.rules))
    return (
        _with_metrics(documents, text_col, metrics_col)
        .filter(violations == 0)
        .drop(metrics_col)
    )


def _failure_bits(metrics: Column, rules: Sequence[Rule]) -> Column:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    failures = (
        F.when(rule.fails(metrics), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return reduce(operator.add, failures, F.lit(0).cast("bigint"))


def _with_metrics(documents: DataFrame, text_col: str, metrics_col: str) -> DataFrame:
    """Add the metrics struct via ``explode``, so predicate pushdown cannot duplicate the computation in filters."""
    text = text_column(text_col)
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return documents.withColumn(
        metrics_col,
        F.explode(
            F.array(_let(parts, lambda p: _metrics_struct(text, p.words, p.lines)))
        ),
    )


def _metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        "n_broken": F.regexp_count(text, F.lit(INVALID_CHAR_PATTERN)),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and short-circuit. The rest sort their n-grams to make duplicates
    adjacent.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.phrase == F.get(sorted_ngrams, i - 1).phrase) | (
                entry.phrase == F.get(sorted_ngrams, i + 1).phrase
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).getField("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = _ngrams(words, lambda left, right: F.concat(left, F.lit(" "), right))
    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("phrase"), i.alias("start"))
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(
            _count_duplicates(
                _ngrams(words, lambda left, right: F.xxhash64(left, right))
            )
            == 0,
            0,
        )
        .otherwise(
            _let(
                _let(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _ngrams(
    words: Column, combine: Callable[[Column, Column], Column], n: int = WINDOW_WORDS
) -> Column:
    """Build all word n-grams by recursively combining their two halves. ``n`` must be a power of two."""
    if n == 1:
        return words
    half = n // 2

    def combine_halves(halves: Column) -> Column:
        count = F.size(halves) - half
        return F.zip_with(
            F.slice(halves, 1, count), F.slice(halves, half + 1, count), combine
        )

    return _let(_ngrams(words, combine, half), combine_halves)


def _count_duplicates(items: Column) -> Column:
    return _let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), func)[0]
