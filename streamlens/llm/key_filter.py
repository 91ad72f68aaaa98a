"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a bounded-size table.

A key's hash selects one row of the table and sets one bit in each of its words. Regardless of the
number of keys, the table has at most ``BLOCKS`` rows (about 70 MB as a hash table), so it can
always be broadcast. Rows that the filter rejects have no join match and can skip the shuffle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 19
BLOCKS = 1 << BLOCK_BITS
# The false positive rate is about 1% at 25 million keys and over a third at this limit.
USEFUL_KEYS = 128 * BLOCKS

_WORDS = [f"word_{index}" for index in range(7)]
_PLACE_BITS = 6
_KEYS_PER_BLOCK = 32
# key_sieve ignores the lowest bits of a hash, so keys can safely be preselected on those bits.
_SPARE_BITS = 64 - BLOCK_BITS - _PLACE_BITS * len(_WORDS)

KeyPredicate = Callable[[np.ndarray], np.ndarray]


class KeyFilter:
    """Bloom filter over ``key_hash``, a non-null 64-bit hash of each row in ``table``."""

    def __init__(self, table: DataFrame, key_hash: Column):
        word_aggs = (
            F.bit_or(mask).alias(word) for word, mask in _bits(key_hash).items()
        )
        self._blocks = F.broadcast(
            table.groupBy(_block(key_hash).alias("block")).agg(*word_aggs)
        )

    def possible(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return all rows whose hash is in the table, plus some false positives."""
        # With an inner join, Spark would push a later semi join and its shuffle below this filter.
        return df.join(self._blocks, self._has_bits(key_hash), "left_semi")

    def ruled_out(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows that the filter rejects, the complement of :meth:`possible`."""
        return df.join(self._blocks, self._has_bits(key_hash), "left_anti")

    def _has_bits(self, key_hash: Column) -> Column:
        bit_checks = (
            self._blocks[word].bitwiseAND(mask) != 0
            for word, mask in _bits(key_hash).items()
        )
        return reduce(and_, bit_checks, _block(key_hash) == self._blocks["block"])


@contextmanager
def key_sieve(table: DataFrame, key: str) -> Iterator[KeyPredicate]:
    """Broadcast a Bloom filter so that tasks can discard NumPy hashes before they become rows.

    Column ``key`` of the materialized ``table`` holds 64-bit hashes. The yielded function returns
    the indices of those hashes in an array, plus some false positives, and is valid until the
    context exits. Small key sets use fewer than ``BLOCKS`` blocks.
    """
    n_blocks = min(1 << (table.count() // _KEYS_PER_BLOCK).bit_length(), BLOCKS)
    broadcast_words = table.sparkSession.sparkContext.broadcast(
        _build_filter_words(table, key, n_blocks)
    )

    def probe(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        hashes = hashes.view(np.int64) >> _SPARE_BITS
        for word_index, words in enumerate(broadcast_words.value):
            bit_positions = (hashes >> (BLOCK_BITS + _PLACE_BITS * word_index)) & 63
            hits = np.flatnonzero(
                (words.take(hashes & (n_blocks - 1)) >> bit_positions) & 1 == 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices

    try:
        yield probe
    finally:
        broadcast_words.destroy()


def _build_filter_words(table: DataFrame, key: str, n_blocks: int) -> np.ndarray:
    key_hash = F.shiftright(key, _SPARE_BITS)
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in _bits(key_hash).items())
    blocks = (
        table.groupBy(key_hash.bitwiseAND(n_blocks - 1).alias("block"))
        .agg(*word_aggs)
        .toArrow()
    )
    words = np.zeros((len(_WORDS), n_blocks), np.int64)
    block_indices = blocks["block"].to_numpy()
    for row, word in zip(words, _WORDS):
        row[block_indices] = blocks[word].to_numpy()
    return words


def _block(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(BLOCKS - 1)


def _bits(key_hash: Column) -> dict[str, Column]:
    def build_mask(word_index: int) -> Column:
        bit_position = F.shiftright(
            key_hash, BLOCK_BITS + _PLACE_BITS * word_index
        ).bitwiseAND(63)
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_position.cast("int")
        )

    return {word: build_mask(word_index) for word_index, word in enumerate(_WORDS)}
