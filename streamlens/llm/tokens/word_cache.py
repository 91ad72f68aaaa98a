"""Cache token ids so each distinct word is encoded once instead of once per occurrence.

Byte-level BPE encodes each match of a split pattern independently. Texts are split in NumPy at
positions that are guaranteed match boundaries regardless of what follows, so concatenating the
token ids of the parts gives exactly the token ids of the full text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlens.llm.texts import Ragged, to_python_list, utf8_bytes

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Use larger slices than usual to amortize looking up each slice's distinct words.
SLICE_BYTES = 2 << 20
CACHE_BYTES = 48 << 20
CACHE_CHUNKS = 1024

# In UTF-8, the second-to-last byte of any non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})


class WordCache:
    """Caching text encoder. ``encode`` must return each word's token ids as packed int32 bytes."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._known = _CACHE_SCHEMA.empty_table()

    def __call__(self, texts: pa.Array) -> Ragged:
        data, offsets = utf8_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        words = (
            Ragged(data, split_points).to_binary().view(pa.string()).dictionary_encode()
        )
        ids, byte_offsets = utf8_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return Ragged(
            ids.view(np.int32),
            byte_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding any cache misses.

        The cache grows by appending chunks to avoid copying, and is reset when it gets too large.
        """
        cache = self._known
        if (
            cache.get_total_buffer_size() > CACHE_BYTES
            or cache["ids"].num_chunks > CACHE_CHUNKS
        ):
            cache = self._known = _CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        ids = cache["ids"].filter(word_indices.is_valid()).chunks
        if len(misses := words.filter(is_miss)):
            ids.append(self._encode(to_python_list(misses)))
            self._known = pa.concat_tables(
                [cache, pa.table([misses, ids[-1]], schema=_CACHE_SCHEMA)]
            )
        take_indices = np.empty(len(words), np.int64)
        take_indices[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = (
            np.arange(len(words))
        )
        return pa.chunked_array(ids, pa.binary()).combine_chunks().take(take_indices)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where splitting cannot change the tokenization.

    These are where ASCII whitespace follows a visible character, or where an ASCII digit or symbol
    follows an ASCII letter.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_digit_or_symbol = is_visible & ~is_letter
    may_be_space = np.logical_or.reduce(
        [data[:-1] == byte for byte in _UNICODE_SPACE_BYTES]
    )
    is_visible[1:] |= (data[1:] >= 0x80) & ~may_be_space

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_digit_or_symbol[1:]
    )
    return is_split
