"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Each stage's output is materialized to the shared directory before the
next stage starts, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.dedup.decontamination import drop_contaminated
from streamlens.llm.dedup.near_duplicates import drop_near_duplicates
from streamlens.llm.frames import materialize
from streamlens.llm.privacy.personal_data import default_model, redact
from streamlens.llm.tables import read_corpus_table
from streamlens.llm.texts import sanitize_text
from streamlens.llm.tokens.bpe import round_trip
from streamlens.llm.tokens.vocabulary import RANKS_FILE, resolve_vocabulary_path
from streamlens.llm.web.language_id import filter_by_language
from streamlens.llm.web.language_model import fit_language_model


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as any language that appears in the ``lang`` column.

    A document's own ``lang`` may be null. Null, empty and letterless texts are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Keeps all rows and preserves nulls."""
    masked_df = docs.withColumn("text", redact("text", default_model()))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text) and whether they decode to the text."""
    tokens = round_trip("text", resolve_vocabulary_path(RANKS_FILE))
    return docs.select("doc_id", "text", tokens.alias("tokens")).select(
        "doc_id",
        "tokens.ids",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        (F.col("tokens.decoded") == sanitize_text("text")).alias("decodes_back"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
