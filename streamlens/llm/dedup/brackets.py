"""Find the source of an edited passage whose seeds point to earlier partial copies of it.

A passage starts with a word n-gram (a *run*) whose preceding word varies across the documents that
contain it, and ends with one whose following word varies. Two such boundary runs, a passage length
apart, form a *bracket*. A document that contains only a shorter fragment has none of the passage's
brackets, so partial copies cannot mask the source, however many there are. Every run near an
uncovered shared seed is checked, not just the minimisers.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.dedup.exact_windows import (
    iter_code_chunks,
    prefix_counts,
    filter_window_starts,
    in_ranges,
    hash_word_runs,
)
from streamlens.llm.frames import Store, with_join_hint, sparse_join, step_tables
from streamlens.llm.key_filter import KeyPredicate, key_sieve
from streamlens.llm.texts import Ragged, mix, iter_slices

# A key filter with this many runs still rejects 99% of non-members. Larger lookups are split into
# several passes, each of which stores and shuffles only its own shard.
RUNS_PER_PASS = 25_000_000
MAX_PASSES = 8

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_RUN_SCHEMA = """
    run long, doc_id long, text_hash long, place int, before int, after int,
    is_open boolean, is_edge boolean, uncovered_before int, uncovered_through int"""
_BRACKET_SCHEMA = (
    "doc_id long, bracket long, length int, start int, unsettled array<int>"
)
_BRACKET_BATCH_SIZE = 1 << 17
_MAX_CACHED_BRACKETS = 1 << 21


def find_shared_brackets(
    encoded_docs: DataFrame,
    seed_ranges: DataFrame,
    passages: DataFrame,
    run_words: int,
    min_words: int,
    min_identity: float,
    store: Store,
) -> DataFrame:
    """Return each ``doc_id``'s brackets ``start, end`` with words not covered by ``passages``.

    Each is matched to ``source_start, source_end`` in the earlier ``source_doc_id`` where its length
    is closest; ties go to the earliest document. ``encoded_docs`` holds the word ``codes`` of the
    documents, and ``seed_ranges`` the ``start, end`` ranges of their shared seeds.
    """
    bracket_params = run_words, min_words, min_identity
    boundary_runs = _find_boundary_runs(
        _with_coverage_ranges(encoded_docs, seed_ranges, passages),
        run_words,
        min_words,
        store,
    )
    sorted_runs = boundary_runs.repartition(*_DOCUMENT_KEYS).sortWithinPartitions(
        *_DOCUMENT_KEYS, "place"
    )
    brackets = store(
        sorted_runs.mapInArrow(
            lambda batches: _needed(_generate_brackets(batches, *bracket_params)),
            _BRACKET_SCHEMA,
        )
    )
    first_occurrences = store(
        brackets.groupBy("bracket", "length")
        .agg(F.min(F.struct("doc_id", "start", "length")).alias("holder"))
        .groupBy("bracket")
        .agg(
            F.collect_list("holder").alias("holders"),
            F.min("holder.doc_id").alias("earliest"),
        )
    )
    length = F.col("length")

    def score_source(source: Column) -> Column:
        difference = F.abs(length - source["length"])
        is_eligible = (source["doc_id"] < F.col("doc_id")) & (
            length - difference >= min_identity * length
        )
        return F.when(
            is_eligible,
            F.struct(difference.alias("difference"), source.alias("holder")),
        )

    return (
        brackets.filter(F.size("unsettled") > 0)
        .join(with_join_hint(first_occurrences), "bracket")
        .filter(F.col("earliest") < F.col("doc_id"))
        .withColumn(
            "nearest", F.array_min(F.transform("holders", score_source))["holder"]
        )
        # A filter on ``nearest`` would be pushed down into the join, evaluating it twice.
        .withColumn(
            "start", F.explode(F.when(F.col("nearest").isNotNull(), F.col("unsettled")))
        )
        .select(
            "doc_id",
            F.col("nearest.doc_id").alias("source_doc_id"),
            "start",
            (F.col("start") + length).alias("end"),
            F.col("nearest.start").alias("source_start"),
            (F.col("nearest.start") + F.col("nearest.length")).alias("source_end"),
        )
    )


def _with_coverage_ranges(
    encoded_docs: DataFrame, seed_ranges: DataFrame, passages: DataFrame
) -> DataFrame:
    """Join each document's codes with its ``seeded`` and ``covered`` ranges."""

    def collect_ranges(
        ranges: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        projected = ranges.select(
            *(F.col(column).cast("long") for column in (*keys, "start", "end"))
        )
        merged = projected.mapInArrow(
            lambda batches: _merge_overlapping_ranges(batches, keys), projected.schema
        )
        return merged.groupBy(*keys).agg(
            F.collect_set(F.struct("start", "end")).alias(output_col)
        )

    doc_ranges = (
        encoded_docs.select(*_DOCUMENT_KEYS)
        .join(collect_ranges(seed_ranges, ["doc_id"], "seeded"), "doc_id", "left")
        .join(
            collect_ranges(passages, _DOCUMENT_KEYS, "covered"), _DOCUMENT_KEYS, "left"
        )
    )
    return encoded_docs.join(doc_ranges.hint("merge"), _DOCUMENT_KEYS)


def _merge_overlapping_ranges(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping ranges with equal ``keys`` within each batch."""
    for batch in filter(len, batches):
        batch = batch.sort_by([(name, "ascending") for name in (*keys, "start")])
        group_offsets = (
            np.cumsum(_group_start_mask(*(batch[name].to_numpy() for name in keys)))
            << 32
        )
        starts = batch["start"].to_numpy()
        ends = batch["end"].to_numpy()
        prev_max_ends = np.pad(np.maximum.accumulate(group_offsets + ends)[:-1], (1, 0))
        first_rows = np.flatnonzero(group_offsets + starts > prev_max_ends)
        first_values = {name: batch[name].take(first_rows) for name in (*keys, "start")}
        yield pa.record_batch(
            {**first_values, "end": np.maximum.reduceat(ends, first_rows)}
        )


def _find_boundary_runs(
    docs_with_ranges: DataFrame, run_words: int, min_words: int, store: Store
) -> DataFrame:
    """Return all occurrences of boundary runs (``opens`` or ``closes``) open in a later document.

    The codes are shuffled once, regardless of the number of passes. Each pass retains only its results.
    """

    def scan_runs(key_filter: KeyPredicate, shard: tuple[int, int]) -> DataFrame:
        return documents.mapInArrow(
            lambda batches: _extract_runs(batches, *run_params, key_filter, shard),
            _RUN_SCHEMA,
        )

    def has_multiple_values(name: str) -> Column:
        return F.min(name) != F.max(name)

    def execute_pass(pass_index: int) -> DataFrame:
        shard_runs = open_runs.filter(F.pmod("run", F.lit(n_passes)) == pass_index)
        last_open_doc_id = F.max(F.when(F.col("is_open"), F.col("doc_id")))
        with step_tables(spark, "pass") as pass_store, key_sieve(
            shard_runs, "run"
        ) as key_filter:
            # A false positive from the key filter is not open anywhere, so ``repeats`` is never true.
            occurrences = pass_store(scan_runs(key_filter, (pass_index, n_passes)))
            boundaries = pass_store(
                occurrences.groupBy("run")
                .agg(
                    (F.min("doc_id") < last_open_doc_id).alias("repeats"),
                    (has_multiple_values("before") | F.max("is_edge")).alias("opens"),
                    (has_multiple_values("after") | F.max("is_edge")).alias("closes"),
                )
                .filter("repeats AND (opens OR closes)")
                .drop("repeats")
            )
            return store(
                sparse_join(occurrences, boundaries, "run").drop(
                    "before", "after", "is_edge"
                )
            )

    spark = docs_with_ranges.sparkSession
    run_params = (run_words, min_words)
    with step_tables(spark, "runs") as shared_store:
        documents = shared_store(docs_with_ranges)
        seeded_docs = documents.filter(F.col("seeded").isNotNull())
        open_runs = shared_store(
            seeded_docs.mapInArrow(
                lambda batches: _extract_open_runs(batches, *run_params), "run long"
            )
        )
        n_open_runs = open_runs.agg(F.approx_count_distinct("run")).first()[0]
        n_passes = min(math.ceil(n_open_runs / RUNS_PER_PASS), MAX_PASSES) or 1
        return reduce(DataFrame.union, map(execute_pass, range(n_passes)))


def _generate_brackets(
    batches: Iterator[pa.RecordBatch],
    run_words: int,
    min_words: int,
    min_identity: float,
) -> Iterator[pa.RecordBatch]:
    """Pair each opening run with every closing run roughly a passage length away.

    Periodic text produces the same bracket at every shift, so a document's identical brackets are
    collapsed into one row with their first ``start`` and the starts of the ``unsettled`` ones.
    """
    # A passage with no closing run within twice the minimum length continues verbatim for that long.
    min_distance = max(int(min_identity * min_words) - run_words, run_words)
    max_distance = 2 * min_words - run_words
    for batch in _rebatch_by_document(batches):
        runs = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        positions = (
            np.cumsum(_group_start_mask(runs["doc_id"], runs["text_hash"])) << 32
        ) + runs["place"]
        openings = np.flatnonzero(runs["opens"])
        closings = np.flatnonzero(runs["closes"])
        lower_bounds = np.searchsorted(
            positions[closings], positions[openings] + min_distance
        )
        counts = (
            np.searchsorted(
                positions[closings], positions[openings] + max_distance, "right"
            )
            - lower_bounds
        )
        offsets = np.pad(np.cumsum(counts), (1, 0))
        for chunk in iter_slices(offsets, _BRACKET_BATCH_SIZE):
            pair_indices = np.arange(offsets[chunk.start], offsets[chunk.stop])
            closing_rows = closings[
                pair_indices
                + np.repeat(lower_bounds[chunk] - offsets[chunk], counts[chunk])
            ]
            opening_rows = np.repeat(openings[chunk], counts[chunk])
            if len(opening_rows):
                yield _deduplicate_brackets(
                    runs, opening_rows, closing_rows, run_words, min_words
                )


def _deduplicate_brackets(
    runs: dict,
    opening_rows: np.ndarray,
    closing_rows: np.ndarray,
    run_words: int,
    min_words: int,
) -> pa.RecordBatch:
    hashes = runs["run"].view(np.uint64)
    brackets = mix(mix(np.uint64(0), hashes[opening_rows]), hashes[closing_rows]).view(
        np.int64
    )
    lengths = runs["place"][closing_rows] + run_words - runs["place"][opening_rows]
    order = np.lexsort((lengths, brackets))
    opening_rows = opening_rows[order]
    closing_rows = closing_rows[order]
    brackets = brackets[order]
    lengths = lengths[order]
    doc_ids = runs["doc_id"][opening_rows]
    starts = runs["place"][opening_rows]
    has_uncovered = (
        runs["uncovered_through"][closing_rows] > runs["uncovered_before"][opening_rows]
    )
    needs_source = (
        runs["is_open"][opening_rows] & runs["is_open"][closing_rows] & has_uncovered
    )
    needs_source &= lengths >= min_words
    group_starts = np.flatnonzero(_group_start_mask(doc_ids, brackets, lengths))
    sizes = np.add.reduceat(needs_source, group_starts, dtype=np.int64)
    return pa.record_batch(
        {
            "doc_id": doc_ids[group_starts],
            "bracket": brackets[group_starts],
            "length": lengths[group_starts],
            "start": starts[group_starts],
            "unsettled": Ragged.of_sizes(starts[needs_source], sizes).to_lists(),
        }
    )


def _needed(
    batches: Iterator[pa.RecordBatch], n_slots: int = _MAX_CACHED_BRACKETS
) -> Iterator[pa.RecordBatch]:
    """Drop resolved brackets already seen with the same length in an earlier document.

    These rows neither need a source nor can be one. Each task keeps a fixed-size cache of
    occurrences; a cache miss only lets a redundant row through.
    """
    cache = np.zeros(n_slots, [("key", np.uint64), ("doc_id", np.int64)])
    for batch in batches:
        hashes, lengths = (batch[name].to_numpy() for name in ("bracket", "length"))
        keys = mix(hashes.view(np.uint64), lengths.astype(np.uint64))
        entries = np.rec.fromarrays([keys, batch["doc_id"].to_numpy()], cache.dtype)
        slots = (keys % np.uint64(len(cache))).view(np.int64)
        is_new = _group_start_mask(keys) & (cache["key"][slots] != keys)
        cache[slots[is_new]] = entries[is_new]
        cached_entries = cache.take(slots)
        is_first = (cached_entries["key"] != keys) | (
            cached_entries["doc_id"] >= entries["doc_id"]
        )
        yield batch.filter(
            is_first | (batch["unsettled"].value_lengths().to_numpy() > 0)
        )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split batches sorted by ``doc_id`` at document boundaries."""
    buffered = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        if split_index := np.searchsorted(doc_ids, doc_ids[-1]):
            yield pa.concat_batches([*buffered, batch[:split_index]])
            buffered = []
        buffered.append(batch[split_index:])
    if buffered:
        yield pa.concat_batches(buffered)


def _group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    differs = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[True], differs])


def _extract_open_runs(
    batches: Iterator[pa.RecordBatch], width: int, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield hashes of the open ``width``-word runs: those within ``radius`` of an uncovered seed."""
    for chunk, words in iter_code_chunks(batches):
        uncovered_seed_counts = prefix_counts(
            in_ranges(chunk["seeded"], words) & ~in_ranges(chunk["covered"], words)
        )
        padded_counts = np.pad(uncovered_seed_counts, radius, "edge")
        span = width + 2 * radius
        positions, doc_indices = filter_window_starts(
            np.flatnonzero(padded_counts[span:] > padded_counts[:-span]), words, width
        )
        doc_bounds = words.offsets[doc_indices], words.offsets[doc_indices + 1]
        positions = positions[
            _any_in_range(
                uncovered_seed_counts,
                positions - radius,
                positions + width + radius,
                *doc_bounds,
            )
        ]
        yield pa.record_batch(
            {"run": hash_word_runs(words.values, width)[positions].view(np.int64)}
        )


def _extract_runs(
    batches: Iterator[pa.RecordBatch],
    width: int,
    radius: int,
    key_filter: KeyPredicate,
    shard: tuple,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``width``-word runs that pass ``key_filter``, whether or not they are open.

    ``shard`` is ``(pass_index, n_passes)``; runs are hash-partitioned across the passes.
    """
    pass_index, n_passes = shard
    for chunk, words in iter_code_chunks(batches):
        hashes = hash_word_runs(words.values, width).view(np.int64)
        positions = key_filter(hashes)
        positions, doc_indices = filter_window_starts(
            positions[hashes[positions] % n_passes == pass_index], words, width
        )
        doc_starts, doc_ends = (
            words.offsets[doc_indices],
            words.offsets[doc_indices + 1],
        )

        is_uncovered = ~in_ranges(chunk["covered"], words)
        uncovered_seed_counts = prefix_counts(
            in_ranges(chunk["seeded"], words) & is_uncovered
        )
        follows_open, is_open, precedes_open = (
            _any_in_range(
                uncovered_seed_counts,
                positions + (shift - radius),
                positions + (shift + width + radius),
                doc_starts,
                doc_ends,
            )
            for shift in (-1, 0, 1)
        )
        is_interior = (
            follows_open
            & precedes_open
            & (positions > doc_starts)
            & (positions + width < doc_ends)
        )
        codes = np.pad(words.values.astype(np.int32), (0, 1))
        uncovered_counts = prefix_counts(is_uncovered)
        yield pa.record_batch(
            {
                "run": hashes[positions],
                **{name: chunk[name].take(doc_indices) for name in _DOCUMENT_KEYS},
                "place": (positions - doc_starts).astype(np.int32),
                "before": codes[positions - 1] * (positions > doc_starts),
                "after": codes[positions + width] * (positions + width < doc_ends),
                "is_open": is_open,
                "is_edge": is_open & ~is_interior,
                "uncovered_before": uncovered_counts[positions]
                - uncovered_counts[doc_starts],
                "uncovered_through": uncovered_counts[positions + width]
                - uncovered_counts[doc_starts],
            }
        )


def _any_in_range(
    counts: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
) -> np.ndarray:
    """Return whether each range, clipped to its document, contains a word counted in ``counts``."""
    return counts[np.minimum(stops, doc_ends)] > counts[np.maximum(starts, doc_starts)]
