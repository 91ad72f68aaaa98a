"""Select quality cutoffs with a statistical bound on the false rejection rate.

Labelled documents are split by a hash of their id. One third is used to select the best candidate
cutoff for each stratum and rule, and the rest is a holdout set. On the holdout, all cutoffs of a
stratum are relaxed by a shared slack. Slack values are tested from loosest to strictest with an
exact binomial test, stopping at the first failure. Fixed-sequence testing controls the family-wise
error rate across slack values, and a Bonferroni correction controls it across strata. This follows
"Learn then Test" (Angelopoulos et al., 2021).

Scores are integers from 0 to ``STEPS``, so every window function below runs over a histogram of
bounded size, regardless of the number of labels in a stratum.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import Store
from streamlens.operators.lookup import join_lookup

STEPS = 1000

_FOLDS = 3


def certified_cutoffs(
    labelled: DataFrame, rules: Sequence[str], risk: float, error: float, store: Store
) -> DataFrame:
    """Return one row per stratum with certified cutoffs. Scores above a cutoff are rejected.

    ``labelled`` has ``doc_id``, ``stratum``, ``quality`` and one score column per rule. Assuming it
    is a random sample, with probability ``1 - error`` the combined cutoffs reject at most a
    fraction ``risk`` of usable documents in every stratum. The output columns are ``stratum``,
    ``max_<rule>`` and the test results: ``n_holdout``, ``n_rejected``, ``slack`` and ``p_value``.
    """
    if not (0 < risk < 1 and 0 < error <= 0.5):
        raise ValueError(
            "risk must lie between 0 and 1, and error between 0 and one half"
        )
    candidates = store(_propose_cutoffs(labelled.filter(~in_holdout()), rules))
    significance_level = error / max(1, candidates.count())

    usable_holdout = labelled.filter(in_holdout() & (F.col("quality") == 1))
    required_slack = F.greatest(
        F.lit(0), *(F.col(rule) - F.col(f"max_{rule}") for rule in rules)
    )
    histogram = join_lookup(usable_holdout, candidates, "stratum", "doc_id").groupBy(
        "stratum", required_slack.alias("slack")
    )
    stratum_window = Window.partitionBy("stratum")
    n_passed = F.sum("count").over(stratum_window.orderBy("slack"))
    test_results = (
        histogram.count()
        .withColumn("n_holdout", F.sum("count").over(stratum_window))
        .withColumn("n_rejected", F.col("n_holdout") - n_passed)
        .filter(F.col("n_rejected") <= risk * F.col("n_holdout"))
        .withColumn(
            "p_value", binomial_tail(F.col("n_rejected"), F.col("n_holdout"), risk)
        )
    )
    # P-values only increase as slack decreases, so the sequence ends at the smallest passing slack.
    min_passing_slack = (
        test_results.filter(F.col("p_value") <= significance_level)
        .groupBy("stratum")
        .agg(
            F.min(F.struct("slack", "n_holdout", "n_rejected", "p_value")).alias("test")
        )
        .select("stratum", "test.*")
    )
    relaxed_cutoffs = {
        f"max_{rule}": F.least(F.col(f"max_{rule}") + F.col("slack"), F.lit(STEPS))
        for rule in rules
    }
    return candidates.join(min_passing_slack, "stratum").withColumns(relaxed_cutoffs)


def in_holdout() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)) > 0


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the binomial CDF at ``successes``, accumulating the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (trials - k + 1) / k * (probability / (1 - probability))
        log_term, log_sum = acc[0] + F.log(ratio), acc[1]
        new_log_sum = F.greatest(log_term, log_sum) + F.log1p(
            F.exp(-F.abs(log_term - log_sum))
        )
        return F.when(k == 0, acc).otherwise(F.array(log_term, new_log_sum))

    log_p0 = trials * math.log1p(-probability)
    counts = F.sequence(F.lit(0), successes)
    return F.aggregate(
        counts, F.array(log_p0, log_p0), add_term, lambda acc: F.exp(acc[1])
    )


def _propose_cutoffs(labelled: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Select the cutoff per stratum and rule that maximises low-quality minus usable rejections.

    Each cutoff is the midpoint between two adjacent observed scores.
    """
    scores = labelled.unpivot(["stratum", "quality"], list(rules), "rule", "score")
    gain_by_score = scores.groupBy("stratum", "rule", "score").agg(
        F.sum(1 - 2 * F.col("quality")).alias("net")
    )
    score_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("score"))
    candidates = gain_by_score.select(
        "stratum",
        "rule",
        F.sum("net").over(score_window).alias("gain"),
        F.floor((F.col("score") + F.lead("score").over(score_window)) / 2).alias(
            "cutoff"
        ),
    ).filter((F.col("gain") > 0) & F.col("cutoff").isNotNull())

    def select_best_cutoff(rule: str) -> Column:
        best = F.max(F.when(F.col("rule") == rule, F.struct("gain", "cutoff")))
        return F.coalesce(best["cutoff"], F.lit(STEPS)).alias(f"max_{rule}")

    return candidates.groupBy("stratum").agg(*map(select_best_cutoff, rules))
