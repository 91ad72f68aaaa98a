"""A byte-trigram model that scores the likelihood of a text in each language."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike
from streamlens.llm.texts import (
    Ragged,
    map_text_rows,
    map_texts,
    utf8_bytes,
    sanitize_text,
)

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

_NGRAM_ORDER = 3
_MIN_NOVELTY = 0.01
_SPACE = 0x20
# Map ASCII digits, symbols and whitespace to a space.
_LETTER_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Log probability ratios against the uniform distribution, per language and trigram bucket."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: ColumnLike) -> Column:
        """Return a struct of ``n_trigrams`` and each language's ``log_odds`` against random bytes.

        Each byte appears in three overlapping trigrams, so the sums are divided by three.
        """

        def score(texts: pa.Array) -> pa.Array:
            buckets = _hash_trigrams(texts)
            has_trigrams = buckets.sizes() > 0
            sums = np.zeros((len(texts), len(self.languages)))
            for lang_idx, lang_weights in enumerate(self.weights):
                terms = lang_weights.take(buckets.values)
                starts = buckets.offsets[:-1][has_trigrams]
                sums[has_trigrams, lang_idx] = np.add.reduceat(
                    terms, starts, dtype=np.float64
                )
            log_odds = Ragged(
                sums.ravel() / _NGRAM_ORDER,
                np.arange(len(texts) + 1) * len(self.languages),
            )
            columns = {"n_trigrams": buckets.sizes(), "log_odds": log_odds.to_lists()}
            return pa.record_batch(columns).to_struct_array()

        return map_texts(
            text, score, "struct<n_trigrams: long, log_odds: array<double>>"
        )


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model by counting trigrams in the full ``text`` of each row with a non-null ``lang``.

    Each distinct label becomes a language and adds 256 KB to the model, regardless of its row
    count. Witten-Bell smoothing interpolates towards uniform by the rate of unseen trigrams.
    """
    labels_df = labelled_df.filter(F.col("lang").isNotNull()).select("lang").distinct()
    languages = sorted(row.lang for row in labels_df.collect())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            buckets = _hash_trigrams(batch["text"])
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                counts,
                np.repeat(lang_indices * BUCKETS, buckets.sizes()) + buckets.values,
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    texts_df = labelled_df.select("lang", sanitize_text("text").alias("text"))
    partial_counts_df = map_text_rows(
        texts_df.filter(F.col("lang").isin(languages)),
        count_trigrams,
        "cell long, n long",
    )
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), BUCKETS), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    n_total = counts.sum(axis=1, keepdims=True)
    n_distinct = (counts > 0).sum(axis=1, keepdims=True)
    unseen_prob = np.maximum(
        (n_distinct + 1) / (n_distinct + n_total + 1), _MIN_NOVELTY
    )
    ratios = (1 - unseen_prob) * BUCKETS * counts / np.maximum(n_total, 1) + unseen_prob
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of each lowercased trigram whose middle byte is part of a word."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    data, offsets = utf8_bytes(padded)
    letters = np.frombuffer(data.tobytes().translate(_LETTER_TABLE), np.uint8)
    letters_u32 = letters.astype(np.uint32)
    middle_indices = np.flatnonzero(letters != _SPACE)
    trigrams = (letters_u32[:-2] << 16 | letters_u32[1:-1] << 8 | letters_u32[2:])[
        middle_indices - 1
    ]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return Ragged(buckets.astype(np.intp), np.searchsorted(middle_indices, offsets))
