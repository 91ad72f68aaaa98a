"""Find exact repeats that are missed when each seed is linked only to its first occurrence.

The first document with a seed may contain too little of a passage that a later one has in full.
The few passage-length windows that could still be repeats are therefore looked up by hash.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.frames import Store, with_join_hint
from streamlens.llm.key_filter import KeyPredicate, key_sieve
from streamlens.llm.texts import Ragged, mix, iter_slices, utf8_bytes

CODE_BYTES = 4

# Hashing makes many passes over the words, so it is fastest when a chunk fits in a core's cache.
_CHUNK_BYTES = 1 << 18


def find_missed_repeats(
    encoded_docs: DataFrame,
    candidate_ranges: DataFrame,
    passages: DataFrame,
    width: int,
    store: Store,
) -> DataFrame:
    """Return exact repeats with words not covered by ``passages``, using the same columns.

    ``encoded_docs`` holds the word ``codes`` of every document that could contain a repeat.
    ``candidate_ranges`` holds the ``start, end`` ranges of each ``doc_id`` within which any repeat
    of ``width`` words must lie.
    """

    def scan_windows(
        df: DataFrame, key_filter: KeyPredicate | None = None
    ) -> DataFrame:
        schema = "window long, doc_id long, text_hash long, start long"
        return df.mapInArrow(
            lambda batches: _extract_windows(batches, width, key_filter), schema
        )

    ranges = F.collect_set(F.struct("start", "end"))
    doc_keys = ["doc_id", "text_hash"]
    eligible_ranges = candidate_ranges.filter(F.col("end") - F.col("start") >= width)
    doc_ranges = store(
        encoded_docs.select(
            *doc_keys, (F.octet_length("codes") / CODE_BYTES).alias("n_words")
        )
        .join(eligible_ranges.groupBy("doc_id").agg(ranges.alias("suspect")), "doc_id")
        .join(
            passages.groupBy(*doc_keys).agg(ranges.alias("covered")), doc_keys, "left"
        )
        .filter(
            "exists(covered, range -> range.end - range.start = n_words) IS NOT TRUE"
        )
    )
    candidate_windows = store(
        scan_windows(encoded_docs.join(with_join_hint(doc_ranges), doc_keys))
    )
    candidate_hashes = store(candidate_windows.select("window").distinct())
    with key_sieve(candidate_hashes, "window") as key_filter:
        # Materialize first: Spark would not split a skewed join key that is also the next groupBy key.
        occurrences = store(
            scan_windows(encoded_docs, key_filter).join(
                with_join_hint(candidate_hashes), "window"
            )
        ).groupBy("window")
    first_occurrences = store(
        occurrences.agg(F.min(F.struct("doc_id", "start")).alias("source"))
    )
    hits = (
        candidate_windows.join(with_join_hint(first_occurrences), "window")
        .filter(F.col("source.doc_id") < F.col("doc_id"))
        .withColumn("source_doc_id", F.col("source.doc_id"))
        .withColumn("shift", F.col("source.start") - F.col("start"))
    )
    alignment_keys = [*doc_keys, "source_doc_id", "shift"]
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    consecutive_hits = hits.withColumn("run", run_id).groupBy(*alignment_keys, "run")
    return consecutive_hits.agg(
        F.min("start").alias("start"),
        (F.max("start") + width).alias("end"),
        F.min("source.start").alias("source_start"),
        (F.max("source.start") + width).alias("source_end"),
        F.lit(0).cast("long").alias("edits"),
    ).select(*passages.columns)


def _extract_windows(
    batches: Iterator[pa.RecordBatch], width: int, key_filter: KeyPredicate | None
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that pass ``key_filter``.

    Without a filter, yield those entirely within ``suspect`` ranges and not fully ``covered``.
    """
    for chunk, words in iter_code_chunks(batches):
        hashes = _rolling_hashes(words.values, width).view(np.int64)
        positions, doc_indices = filter_window_starts(
            key_filter(hashes) if key_filter else np.arange(len(hashes)), words, width
        )
        if not key_filter:
            candidate_counts, covered_counts = (
                prefix_counts(in_ranges(chunk[name], words))
                for name in ("suspect", "covered")
            )
            is_candidate = (
                covered_counts[positions + width] - covered_counts[positions] < width
            )
            is_candidate &= (
                candidate_counts[positions + width] - candidate_counts[positions]
                == width
            )
            positions, doc_indices = positions[is_candidate], doc_indices[is_candidate]
        key_columns = {
            name: chunk[name].take(doc_indices) for name in ("doc_id", "text_hash")
        }
        starts = positions - words.offsets[doc_indices]
        yield pa.record_batch(
            {"window": hashes[positions], **key_columns, "start": starts}
        )


def _rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` codes starting at each position by repeatedly doubling the hashed span."""
    hashes, span = mix(codes, np.uint64(1)), 1
    while step := min(span, width - span):
        hashes = mix(mix(hashes, np.uint64(1)), np.roll(hashes, -step))
        span = span + step
    return hashes


def hash_word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive words, including runs that span documents."""
    n_runs = max(len(words) - width + 1, 0)
    return reduce(
        mix, (words[offset : offset + n_runs] for offset in range(width)), np.uint64(0)
    )


def iter_code_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield size-bounded chunks of the batches, each with its unpacked word ``codes``."""
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in iter_slices(utf8_bytes(batch["codes"]).offsets, _CHUNK_BYTES)
        ):
            data, offsets = utf8_bytes(chunk["codes"])
            yield chunk, Ragged(
                data.view(np.uint32).astype(np.uint64), offsets // CODE_BYTES
            )


def filter_window_starts(
    positions: np.ndarray, words: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``positions`` where ``width`` words fit in a document, and their document indices."""
    doc_indices = words.owners()[positions]
    in_bounds = positions + width <= words.offsets[1:][doc_indices]
    return positions[in_bounds], doc_indices[in_bounds]


def in_ranges(ranges: pa.ListArray, words: Ragged) -> np.ndarray:
    """Return a mask of the words that fall within any of their document's ranges."""
    doc_indices = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0))
    deltas = np.zeros(len(words.values) + 1, np.int32)
    for endpoints, delta in zip(ranges.flatten().flatten(), (1, -1)):
        positions = words.offsets[doc_indices] + np.clip(
            endpoints.to_numpy(), 0, words.sizes()[doc_indices]
        )
        np.add.at(deltas, positions, delta)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def prefix_counts(mask: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` before each position, including the end position."""
    return np.pad(np.cumsum(mask, dtype=np.int32), (1, 0))
