"""Bayesian language identification from a document's text, declared language and host.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The prior is smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the
corpus, with extra weight on a country-code TLD's main language. These priors and the reliability
of declared languages are estimated by summing text-only probabilities. To avoid double counting,
each level excludes the level below it, and each document excludes itself (leave-one-out).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import let
from streamlens.llm.frames import (
    Store,
    with_join_hint,
    scratch_tables,
    materialize,
    text_hash,
    exclude_documents,
)
from streamlens.llm.web.language_model import LanguageModel
from streamlens.llm.web.markup import extract_declared_language, extract_main_text
from streamlens.llm.web.urls import extract_host

UNDETERMINED = "und"

# Weight of a prior, as a pseudo-count of documents.
PRIOR_STRENGTH = 5
# Prior assumptions, updated from the corpus: the fraction of declared languages that are correct,
# and the fraction of documents under a country-code TLD that are in its main language.
DECLARED_LANGUAGE_ACCURACY = 0.9
COUNTRY_LANGUAGE_WEIGHT = 0.8

# Country-code TLDs grouped by their main language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}

# The registrable domain: a host's last two labels, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]++)\z"
)


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Build the input to :func:`identify_languages` from ``page_id``, ``url`` and ``html``."""
    return pages.select(
        "page_id",
        extract_main_text("html").alias("text"),
        F.regexp_replace(extract_host("url"), r"^.*@|:[0-9]*\z", "").alias("host"),
        extract_declared_language("html").alias("declared"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Build the input to :func:`identify_languages` from plain-text documents.

    The declared language is null, and ``source`` is used as the host.
    """
    null_declared = F.lit(None).cast("string").alias("declared")
    return documents.select(
        "doc_id", text_hash(), "text", F.col("source").alias("host"), null_declared
    )


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    keys: Sequence[str],
    min_confidence: float = 0.65,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's ``language`` from its ``text``, ``host`` and ``declared`` columns.

    The output also has ``keys``, ``host``, ``declared``, ``text_language`` (the text-only
    prediction), ``confidence`` and ``kept``. A row is kept if its confidence is at least
    ``min_confidence`` and its language is in ``wanted`` (default: all languages).

    A null host or declared language adds no evidence, and ties are broken alphabetically. Text
    that has no letters (including null or empty text), or that fits no language better than random
    bytes, is labelled ``und`` with confidence 0 and is not kept. A model with no languages rejects
    only text without letters.
    """
    with scratch_tables(evidence.sparkSession, "language-evidence") as store:
        language_code = F.regexp_substr(
            F.lower(F.trim("declared")), F.lit(r"^[a-z]{2,3}(?![a-z])")
        )
        scored_df = evidence.select(
            *keys,
            F.nullif("host", F.lit("")).alias("host"),
            language_code.alias("declared"),
            model.evidence("text").alias("evidence"),
        ).select(*keys, "host", "declared", "evidence.*")
        is_identified = F.coalesce(F.array_max("log_odds") > 0, F.lit(False))
        probs_df = store(
            scored_df.withColumn(
                "own", F.when(is_identified, _softmax(F.col("log_odds")))
            )
        )

        def predict_language(probs_col: str) -> Column:
            position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
            labels = F.lit(model.languages).cast("array<string>")
            return F.coalesce(F.get(labels, position - 1), F.lit(UNDETERMINED))

        if model.languages:
            posterior_df = _with_posterior(probs_df, model.languages, store)
            allowed = model.languages if wanted is None else list(wanted)
            is_kept = (F.col("confidence") >= min_confidence) & F.col("language").isin(
                allowed
            )
        else:
            posterior_df, is_kept = (
                probs_df.withColumn("posterior", F.col("own")),
                F.col("n_trigrams") > 0,
            )
        predictions_df = posterior_df.select(
            *keys,
            "host",
            "declared",
            "n_trigrams",
            predict_language("own").alias("text_language"),
            predict_language("posterior").alias("language"),
            F.round(F.zeroifnull(F.array_max("posterior")), 6).alias("confidence"),
        )
        return materialize(
            predictions_df.withColumn("kept", is_kept).drop("n_trigrams"), "languages"
        )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, **kwargs
) -> DataFrame:
    """Return the documents that :func:`identify_languages` keeps, preserving all columns."""
    keys = ["doc_id", "text_hash"]
    predictions_df = identify_languages(
        extract_document_evidence(documents), model, keys, **kwargs
    )
    return exclude_documents(documents, predictions_df.filter(~F.col("kept")))


def _with_posterior(df: DataFrame, languages: list[str], store: Store) -> DataFrame:
    def sum_probs(probs: Column) -> Column:
        return F.array(*(F.zeroifnull(F.sum(probs[i])) for i in range(len(languages))))

    text_probs = F.col("own")
    declared = F.col("declared")
    identified_df = df.filter(F.col("own").isNotNull())
    corpus_counts, declared_counts = identified_df.agg(
        sum_probs(text_probs), sum_probs(F.when(declared.isNotNull(), text_probs))
    ).first()
    corpus_prior = [
        (count + 1) / (sum(corpus_counts) + len(languages)) for count in corpus_counts
    ]

    def sum_probs_by(source_df: DataFrame, key: str, probs_col: str) -> DataFrame:
        grouped = source_df.filter(F.col(key).isNotNull()).groupBy(key)
        return store(grouped.agg(sum_probs(F.col(probs_col)).alias(f"by_{key}")))

    domain = F.regexp_substr("host", F.lit(_DOMAIN_PATTERN))
    hosts_df = sum_probs_by(identified_df, "host", "own").withColumns(
        {"domain": domain, "suffix": F.substring_index(domain, ".", -1)}
    )
    suffix_prior = _dirichlet_smooth(
        "by_suffix", "by_domain", _country_tld_prior(languages, corpus_prior)
    )
    priors_df = store(
        hosts_df.join(
            with_join_hint(sum_probs_by(hosts_df, "domain", "by_host")),
            "domain",
            "left",
        )
        .join(
            with_join_hint(sum_probs_by(hosts_df, "suffix", "by_host")),
            "suffix",
            "left",
        )
        .select(
            "host",
            "by_host",
            _dirichlet_smooth("by_domain", "by_host", suffix_prior).alias("prior"),
        )
    )
    host_prior = _dirichlet_smooth(
        "by_host", "own", F.coalesce("prior", F.lit(corpus_prior))
    )

    def estimate_declared_likelihood(language: Column, index: Column) -> Column:
        mismatch_prob = (1 - DECLARED_LANGUAGE_ACCURACY) / len(languages)
        prior_prob = F.when(language == declared, DECLARED_LANGUAGE_ACCURACY).otherwise(
            mismatch_prob
        )
        matching_count = F.greatest(
            F.col("by_declared")[index] - text_probs[index], F.lit(0.0)
        )
        total_count = F.lit(declared_counts)[index] - text_probs[index]
        likelihood = (matching_count + PRIOR_STRENGTH * prior_prob) / (
            total_count + PRIOR_STRENGTH
        )
        return F.when(declared.isNull(), 1.0).otherwise(likelihood)

    declared_likelihoods = F.transform(F.lit(languages), estimate_declared_likelihood)
    context_log_probs = F.zip_with(
        host_prior,
        declared_likelihoods,
        lambda prior, likelihood: F.log(prior * likelihood),
    )
    posterior = _softmax(F.zip_with("log_odds", context_log_probs, lambda x, y: x + y))
    return (
        df.join(with_join_hint(priors_df), "host", "left")
        .join(
            with_join_hint(sum_probs_by(identified_df, "declared", "own")),
            "declared",
            "left",
        )
        .withColumn("posterior", F.when(text_probs.isNotNull(), posterior))
    )


def _country_tld_prior(languages: list[str], corpus_prior: list[float]) -> Column:
    """Shift most of the corpus prior's weight to the main language of a country-code TLD."""
    boost = COUNTRY_LANGUAGE_WEIGHT / (1 - COUNTRY_LANGUAGE_WEIGHT)
    weights = (
        F.when(
            F.col("suffix").isin(COUNTRY_TLDS_BY_LANGUAGE.get(language, [])),
            prob + boost,
        ).otherwise(prob)
        for language, prob in zip(languages, corpus_prior)
    )
    return _normalise(F.array(*weights))


def _dirichlet_smooth(counts_col: str, excluded_col: str, prior: Column) -> Column:
    """Return the Dirichlet posterior mean for ``counts_col`` minus ``excluded_col``.

    Null counts are treated as no observations.
    """

    def smooth_count(prior_prob: Column, index: Column) -> Column:
        count = F.greatest(
            F.col(counts_col)[index] - F.col(excluded_col)[index], F.lit(0.0)
        )
        return count + PRIOR_STRENGTH * prior_prob

    return _normalise(F.transform(prior, smooth_count))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return _normalise(let(logits, exponentiate))
