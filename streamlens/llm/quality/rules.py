"""Rule-based quality filtering with risk-controlled cutoffs, using only DataFrame operations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.frames import scratch_tables, materialize
from streamlens.llm.quality.labels import clean_labels
from streamlens.llm.quality.measures import compute_text_metrics
from streamlens.llm.quality.risk_control import STEPS, certified_cutoffs
from streamlens.operators.lookup import join_lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's score as (numerator, denominator). A higher ratio suggests lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}


class RuleReport(NamedTuple):
    verdicts: DataFrame
    cutoffs: DataFrame


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> RuleReport:
    """Evaluate each row against two fixed rules and per-stratum cutoffs certified on ``labels``.

    A text is ``base_failed`` if it has fewer than 50 words (including null and empty texts) or if
    more than half of its words are repeats. The cutoffs reject at most a fraction ``risk`` of each
    stratum's remaining usable documents; this holds for all strata simultaneously with probability
    ``1 - error``. Strata with too few labels to certify this bound use only the fixed rules. A null
    stratum is treated as ``""``.

    ``verdicts`` has one row per input row, including duplicates and null ids, with ``doc_id``,
    ``stratum``, the text metrics, ``base_failed``, ``failed_rules`` and ``kept``. Duplicate rows
    count once during calibration. ``cutoffs`` contains the certified cutoffs, in thousandths.
    """
    metrics = materialize(
        documents.select(
            "doc_id",
            F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
            F.inline(F.array(compute_text_metrics("text"))),
        ),
        "quality-measures",
    ).withColumn("base_failed", _base_failed())

    with scratch_tables(documents.sparkSession, "quality-labels") as store:
        scores = metrics.filter(~F.col("base_failed")).select(
            "doc_id", "stratum", *(_rule_score(rule).alias(rule) for rule in RULES)
        )
        labelled = store(scores.distinct().join(clean_labels(labels), "doc_id"))
        certified = certified_cutoffs(labelled, list(RULES), risk, error, store)
        cutoffs = materialize(certified, "quality-cutoffs")

    failures = (
        F.when(_rule_score(rule) > F.col(f"max_{rule}"), rule) for rule in RULES
    )
    verdicts = (
        join_lookup(metrics, cutoffs, "stratum", "doc_id", "left")
        .select(
            *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    return RuleReport(verdicts, cutoffs)


def _base_failed() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _rule_score(rule: str) -> Column:
    numerator, denominator = map(F.expr, RULES[rule])
    return F.zeroifnull(F.ceil(F.try_divide(STEPS * numerator, denominator)))
