"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

The template windows of all documents are hash-joined with those of the items. Windows that match
at the same offset form an alignment, which counts only if it fills the slots consistently: each
value in the item maps to a single value in the document, and distinct names stay distinct.
Windows that are mostly slots match different values only at an offset anchored by regular windows.
Everything runs as DataFrame operations, and only matching windows are aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.dedup.templates import NAME, template_windows, with_template
from streamlens.llm.frames import (
    Store,
    with_join_hint,
    only,
    document_join_condition,
    scratch_tables,
    sparse_join,
    materialize,
    text_hash,
    exclude_documents,
)

# An alignment with at most this fraction of changed slots is a quotation, possibly with typos.
MAX_MISMATCH_RATIO = 0.2

_PAIR_KEYS = ["doc_id", "text_hash", "item_id", "item_hash", "item_tokens"]


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 6,
    min_coverage: float = 0.6,
    long_match: int = 25,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Return one row per document and benchmark item that it leaks.

    A match requires consistent alignments covering at least the fraction ``min_coverage`` of the
    item's tokens, or ``long_match`` tokens. An alignment is consistent if at least the fraction
    ``min_consistency`` of the item's slot values map one-to-one. The output columns are ``doc_id``,
    ``text_hash``, ``item_id``, ``coverage`` and ``reparameterised``, which is true if slot values
    differ from the item's.

    Null and empty texts never match. Neither do texts shorter than ``window`` tokens, where a match
    is indistinguishable from chance. Duplicate rows count once. Null ids are treated as regular ids.
    """
    with scratch_tables(documents.sparkSession, "benchmark-windows") as store:
        item_windows = store(_build_item_windows(benchmark, window))
        texts = documents.select("doc_id", text_hash(), "text")
        doc_windows = template_windows(with_template(texts), window).drop(
            "shapes", "is_literal"
        )
        hits = sparse_join(doc_windows, item_windows, "key")
        slot_windows = item_windows.filter("is_literal")
        if slot_windows.isEmpty():
            alignments = _aggregate_alignments(hits)
        else:
            hits = store(hits)
            slot_hits = _match_slot_windows(texts, hits, slot_windows, window, store)
            # Keep the unextended alignments too, in case the slot hits make one inconsistent.
            alignments = _aggregate_alignments(hits).union(
                _aggregate_alignments(hits.unionByName(slot_hits))
            )

        is_quotation = F.col("n_changed") <= F.ceil(
            MAX_MISMATCH_RATIO * F.col("n_slots")
        )
        is_consistent = F.col("n_conflicts") <= (1 - min_consistency) * F.col(
            "n_values"
        )
        n_covered = F.size(F.array_distinct(F.flatten(F.collect_set("places"))))
        matched_pairs = (
            alignments.filter(is_quotation | is_consistent)
            .groupBy(*_PAIR_KEYS)
            .agg(n_covered.alias("n_covered"), F.sum("n_changed").alias("n_changed"))
            .withColumn("coverage", F.col("n_covered") / F.col("item_tokens"))
            .filter(
                (F.col("coverage") >= min_coverage) | (F.col("n_covered") >= long_match)
            )
        )
        best_match = F.max(
            F.struct("coverage", (F.col("n_changed") == 0).alias("literal"))
        )
        matches = matched_pairs.groupBy("doc_id", "text_hash", "item_id").agg(
            best_match.coverage.alias("coverage"),
            (~best_match.literal).alias("reparameterised"),
        )
        return materialize(matches, "benchmark-matches")


def contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match (or nulls) for each row.

    The best match has the highest ``coverage``, with ties broken by the smallest ``item_id``. See
    :func:`benchmark_matches` for ``match_options`` and edge cases.
    """
    sort_key = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "reparameterised"
    )
    matches_by_doc = benchmark_matches(documents, benchmark, **match_options).groupBy(
        "doc_id", "text_hash"
    )
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    contaminated_docs = with_join_hint(materialize(summary, "contamination"))
    texts = documents.select("doc_id", "text")
    return texts.join(
        contaminated_docs, document_join_condition(texts, contaminated_docs), "left"
    ).select(
        texts["doc_id"],
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows flagged by :func:`benchmark_matches`, preserving all columns."""
    return exclude_documents(
        documents, benchmark_matches(documents, benchmark, **match_options)
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build item windows in original, lower and upper case, for copies whose casing hides names."""
    case_variants = F.explode(F.array("text", F.lower("text"), F.upper("text")))
    items = benchmark.select(
        "item_id", text_hash().alias("item_hash"), case_variants.alias("text")
    )
    templated_items = with_template(items).withColumn("item_tokens", F.size("shapes"))
    windows = template_windows(templated_items, window).distinct()
    return windows.withColumnsRenamed({"place": "item_place", "values": "item_values"})


def _match_slot_windows(
    texts: DataFrame,
    hits: DataFrame,
    slot_windows: DataFrame,
    window: int,
    store: Store,
) -> DataFrame:
    """Return the ``slot_windows`` whose shapes match a text at the offset of a regular hit."""
    offset = (F.col("place") - F.col("item_place")).alias("offset")
    anchors = store(
        hits.filter(~F.col("is_literal")).select(*_PAIR_KEYS, offset).distinct()
    )
    join_key = F.xxhash64("doc_id", "text_hash", "place", "shapes").alias("key")
    expected_windows = store(
        anchors.join(
            with_join_hint(slot_windows.drop("item_id")), ["item_hash", "item_tokens"]
        )
        .withColumn("place", F.col("item_place") + F.col("offset"))
        .withColumn("key", join_key)
        .drop("offset")
    )
    doc_windows = template_windows(with_template(only(texts, expected_windows)), window)
    return sparse_join(doc_windows.select(join_key, "values"), expected_windows, "key")


def _aggregate_alignments(hits: DataFrame) -> DataFrame:
    """Return the covered item positions (``places``) and slot statistics for each alignment."""

    def token_struct(shape: Column, index: Column) -> Column:
        return F.struct(
            (F.col("item_place") + index).alias("place"),
            shape.alias("shape"),
            F.col("item_values")[index].alias("expected"),
            F.col("values")[index].alias("found"),
        )

    def count_distinct(tokens: Column, *fields: str) -> Column:
        projected = F.transform(
            tokens, lambda token: F.struct(*(token[name] for name in fields))
        )
        return F.size(F.array_distinct(projected))

    alignments = (
        hits.withColumn("token", F.explode(F.transform("shapes", token_struct)))
        .groupBy(*_PAIR_KEYS, (F.col("place") - F.col("item_place")).alias("offset"))
        .agg(F.collect_set("token").alias("tokens"))
    )
    slots = F.filter("tokens", lambda token: token["shape"] > 0)
    name_slots = F.filter("tokens", lambda token: token["shape"] == NAME)
    n_values = count_distinct(slots, "shape", "expected")
    n_one_to_many = count_distinct(slots, "shape", "expected", "found") - n_values
    n_many_to_one = count_distinct(name_slots, "expected", "found") - count_distinct(
        name_slots, "found"
    )
    return alignments.select(
        *_PAIR_KEYS,
        F.sort_array("tokens.place").alias("places"),
        F.size(slots).alias("n_slots"),
        F.size(
            F.filter(slots, lambda token: token["expected"] != token["found"])
        ).alias("n_changed"),
        n_values.alias("n_values"),
        (n_one_to_many + n_many_to_one).alias("n_conflicts"),
    )
