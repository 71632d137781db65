"""Predict the probability that a transaction fails from features known before execution.

The naive Bayes model sums smoothed log-odds for the payer, programs, fee and signer count. It is stored as a table
with one weight per feature level, because payer cardinality grows with the chain's user count. Training is one
aggregation and scoring is one join. Sums use decimals so that scores are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.indexing.transactions import transactions
from slotmill.operators.evaluation import cached, create_local_dataframe
from slotmill.operators.joins import skew_join

# The number of observations at which a level's own failure rate and the prior have equal weight.
PRIOR_STRENGTH = 50

_WEIGHTS_SCHEMA = "feature string, level string, weight decimal(20,10)"
_INTERCEPT = "intercept"


def features(documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``(signature, slot, failed, feature, level)`` with one row per transaction and feature level."""
    tx_levels = f"""map(
        '{_INTERCEPT}', '',
        'payer', coalesce(fee_payer, ''),
        'fee', string(floor(8 * log2(greatest(fee, 1)))),
        'signers', string(signers))"""
    joined = transactions(documents).join(
        listings.select("signature", "program_id").distinct(), "signature", "left"
    )
    is_first = "row_number() OVER (PARTITION BY signature ORDER BY program_id) = 1"
    levels = f"map_concat(map('program', program_id), if(is_first, {tx_levels}, map()))"
    exploded = joined.selectExpr("*", f"{is_first} AS is_first").selectExpr(
        "signature",
        "slot",
        "err IS NOT NULL AS failed",
        f"explode({levels}) AS (feature, level)",
    )
    return exploded.filter("level IS NOT NULL")


def _estimate_prior_rates(counts: DataFrame) -> dict[str, float]:
    """Estimate each feature's prior failure rate, strictly between 0 and 1.

    Each level's count is capped at ``PRIOR_STRENGTH``, so one high-volume bot cannot inflate the risk of new payers.
    """
    capped_count = f"least(seen, {PRIOR_STRENGTH})"
    rate = f"(double(sum(cast({capped_count} * failures / seen AS decimal(20,10)))) + 0.1) / (sum({capped_count}) + 0.2)"
    return dict(counts.groupBy("feature").agg(F.expr(rate)).collect())


def _log_odds_sql(rate: str) -> str:
    return f"ln(({rate}) / (1 - ({rate})))"


@dataclass(frozen=True)
class FailureModel:
    """A failure model whose ``weights`` has one row per observed level, plus a null-level default per feature."""

    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, folder: str) -> FailureModel:
        """Train on the output of :func:`features`, save the model to a new folder, and return the reloaded model.

        A level's failure rate is smoothed towards its feature's prior. Its weight is the log-odds of that rate minus
        the log-odds of the overall rate.
        """
        counts = examples.groupBy("feature", "level").agg(
            F.expr("count(*) AS seen"), F.expr("count_if(failed) AS failures")
        )
        with cached(counts):
            prior_rates = _estimate_prior_rates(counts)
            priors = create_local_dataframe(
                examples.sparkSession,
                prior_rates.items(),
                "feature string, prior double",
            )
            levels = counts.union(priors.selectExpr("feature", "NULL", "0", "0")).join(
                F.broadcast(priors), "feature"
            )
            smoothed = _log_odds_sql(
                f"(failures + {PRIOR_STRENGTH} * prior) / (seen + {PRIOR_STRENGTH})"
            )
            baseline = _log_odds_sql(f"{prior_rates.get(_INTERCEPT, 0.5)!r}D")
            weight = f"cast({smoothed} - if(feature = '{_INTERCEPT}', 0, {baseline}) AS decimal(20,10)) AS weight"
            levels.selectExpr("feature", "level", weight).write.parquet(folder)
        return cls.load(examples.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FailureModel:
        return cls(spark.read.schema(_WEIGHTS_SCHEMA).parquet(folder))

    def score(self, examples: DataFrame) -> DataFrame:
        """Return ``(signature, failed, failure_score)``. The ``failed`` label is passed through, not used for scoring.

        The default weights for unseen levels have one row per feature, so they are safe to broadcast.
        """
        defaults = self.weights.filter("level IS NULL").selectExpr(
            "feature", "weight AS default_weight"
        )
        weighted = skew_join(examples, self.weights, ["feature", "level"], "left").join(
            F.broadcast(defaults), "feature", "left"
        )
        return weighted.groupBy("signature", "failed").agg(
            F.expr(
                "1 / (1 + exp(-sum(coalesce(weight, default_weight, 0)))) AS failure_score"
            )
        )
