"""Queries that run each corpus operator on a data directory and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.columns import evaluate_once
from streamlens.llm.dedup.decontamination import contamination
from streamlens.llm.dedup.near_duplicates import near_duplicate_groups
from streamlens.llm.dedup.passages import repeated_passages
from streamlens.llm.privacy.patterns import PATTERNS
from streamlens.llm.privacy.personal_data import default_model, detect_pii_spans
from streamlens.llm.quality.classifier import fit_quality_network, quality_score
from streamlens.llm.quality.rules import apply_quality_rules
from streamlens.llm.tables import read_corpus_table
from streamlens.llm.tokens.bpe import round_trip
from streamlens.llm.tokens.packed import read_packed, write_packed
from streamlens.llm.tokens.vocabulary import (
    RANKS_FILE,
    TOKENIZER_FILE,
    resolve_vocabulary_path,
)
from streamlens.llm.web.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from streamlens.llm.web.language_model import fit_language_model
from streamlens.llm.web.url_filter import ALLOW, BLOCK, filter_urls
from streamlens.storage import new_temp_path

END_ID = 0
LABEL_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, verbatim or with different parameters."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return contamination(documents, read_corpus_table(spark, data_dir, "benchmark"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that appear in an earlier document, allowing for edits."""
    return repeated_passages(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out 20% of ids from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    score = quality_score("text", fit_quality_network(documents, train_labels))
    scores = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using cutoffs certified per language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    report = apply_quality_rules(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return report.verdicts.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir, "documents")
    detected = documents.select(
        "doc_id", detect_pii_spans("text", default_model()).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detected.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document and page languages with a model trained on the labelled documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = extract_page_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = extract_document_evidence(documents).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        evidence, fit_language_model(documents), ["doc_id", "page_id"]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the rules matching its URL or its aliases."""
    rule_rows = F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    rules = (
        spark.range(1, numPartitions=1)
        .select(rule_rows)
        .toDF("verdict", "host", "path")
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = round_trip("text", resolve_vocabulary_path(RANKS_FILE, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir, "documents")
    ids_string = F.array_join(F.col("tokens.ids").cast("array<string>"), " ")
    return documents.select("doc_id", evaluate_once(tokens).alias("tokens")).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def packed_token_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the corpus to ``folder`` as bit-packed token ids and return a per-document index."""
    folder = folder or new_temp_path(spark, "packed-tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_packed(
        documents,
        folder,
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        END_ID,
    )
    return read_packed(spark, folder, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
