"""Utilities for processing text with NumPy in bounded-size slices and for hashing words."""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column

# A task's working memory is a small multiple of this size or of its longest text.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]
Tool = TypeVar("Tool")


class Ragged(NamedTuple):
    """Ragged array with one list per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sanitize_text(text: ColumnLike) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in a string or binary array."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_slices(offsets: np.ndarray, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group lists into balanced slices of about ``slice_size`` values, never splitting a list."""
    n_slices = max(1, round((offsets[-1] - offsets[0]) / slice_size))
    splits = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], n_slices + 1)[1:-1]
    )
    return starmap(slice, pairwise(sorted({0, *splits.tolist(), len(offsets) - 1})))


def map_text_rows(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting batches by the size of the ``text`` column."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[rows]
                for rows in iter_slices(utf8_bytes(batch["text"]).offsets, slice_bytes)
            )
            pa.default_memory_pool().release_unused()

    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def map_texts(
    text: ColumnLike,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a text column, never splitting a text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(utf8_bytes(texts).offsets, slice_bytes):
                yield func(texts[rows])
            pa.default_memory_pool().release_unused()

    _set_default_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def cache_per_worker(factory: Callable[..., Tool], *args) -> Callable[[], Tool]:
    """Return a getter for tasks that builds and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must have a fixed size, such as a vocabulary or a model.
    """
    broadcast = SparkSession.active().sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_or_create


def hashed_words(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and return a 64-bit hash per word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(unique_words)), np.uint64
    )
    codes = words.indices.to_numpy()
    is_word = (utf8_bytes(unique_words).sizes() > 0)[codes]
    offsets = word_lists.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Ragged(hashes[codes[is_word]], offsets - n_empty_before)


def mix(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix ``value`` into an order-sensitive 64-bit hash."""
    state = (state ^ value) * _ODD_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words.

    A non-empty text with fewer words produces a single hash covering all of them.
    """
    positions = np.arange(len(words.values))
    remaining = np.repeat(words.offsets[1:], words.sizes()) - positions
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        hashes = mix(
            hashes, padded[offset : offset + len(positions)] * (remaining > offset)
        )
    is_window_start = remaining >= width
    is_window_start[words.offsets[:-1][words.sizes() > 0]] = True
    window_counts = np.maximum(words.sizes() - width + 1, words.sizes() > 0)
    return Ragged.of_sizes(hashes[is_window_start], window_counts)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few slices, unless the session sets its own limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)
