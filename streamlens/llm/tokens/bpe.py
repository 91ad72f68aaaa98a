"""Byte-level BPE column functions. They operate row by row and require no shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike
from streamlens.llm.texts import (
    Ragged,
    map_texts,
    cache_per_worker,
    iter_slices,
    utf8_bytes,
)
from streamlens.llm.tokens.transducer import MergeTransducer
from streamlens.llm.tokens.utf8_stream import Utf8Stream
from streamlens.llm.tokens.vocabulary import read_ranks
from streamlens.llm.tokens.word_cache import SLICE_BYTES, SPLIT_PATTERN, WordCache

DECODE_BLOCK_SIZE = 4096


def encode(text: ColumnLike, ranks_path: str) -> Column:
    """Encode text as token ids, without special-token handling.

    Null or empty text produces an empty array.
    """
    encoder = cache_per_worker(text_encoder, read_ranks(ranks_path))
    return map_texts(
        text, lambda texts: encoder()(texts).to_lists(), "array<int>", SLICE_BYTES
    )


def decode(ids: ColumnLike, ranks_path: str) -> Column:
    """Decode token ids to text.

    Null produces an empty string. Unknown ids and invalid UTF-8 are replaced with U+FFFD.
    """
    decoder = cache_per_worker(TokenDecoder, read_ranks(ranks_path))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in iter_slices(id_lists.offsets.to_numpy().astype(np.int64)):
                values = id_lists[rows].flatten().fill_null(-1).to_numpy()
                sizes = id_lists[rows].value_lengths().fill_null(0).to_numpy()
                yield decoder().texts(Ragged.of_sizes(values, sizes))

    return F.arrow_udf(apply, "string")(ids)


def round_trip(text: ColumnLike, ranks_path: str) -> Column:
    """Encode and decode text in one Python worker. Return a struct of ``ids`` and ``decoded``."""
    ranks = read_ranks(ranks_path)
    encoder = cache_per_worker(text_encoder, ranks)
    decoder = cache_per_worker(TokenDecoder, ranks)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encoder()(texts)
        columns = [ids.to_lists(), decoder().texts(ids)]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return map_texts(
        text, encode_decode, "struct<ids: array<int>, decoded: string>", SLICE_BYTES
    )


def text_encoder(ranks: dict[bytes, int]) -> WordCache:
    """Build a caching encoder that runs each split-pattern match through the BPE transducer."""
    transducer = MergeTransducer(ranks)
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_word(word: str) -> bytes:
        return b"".join(
            [transducer.encode(piece.encode()) for piece in pre_tokenize(word)]
        )

    return WordCache(
        lambda words: pa.array([encode_word(word) for word in words], pa.binary())
    )


class TokenDecoder:
    """Incrementally decodes token ids to text, in blocks as small as a single token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, blocks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each block, then flush any truncated character."""
        utf8_stream = Utf8Stream()
        for block in blocks:
            ids = np.asarray(block, np.int64)
            indices = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
            yield utf8_stream.feed(
                utf8_bytes(self._tokens.take(indices)).values.tobytes()
            )
        yield utf8_stream.finish()

    def texts(self, id_lists: Ragged) -> pa.Array:
        def decode_ids(ids: np.ndarray) -> str:
            starts = range(0, len(ids), DECODE_BLOCK_SIZE)
            return "".join(
                self.stream(ids[start : start + DECODE_BLOCK_SIZE] for start in starts)
            )

        return pa.array([decode_ids(ids) for ids in id_lists.lists()], pa.string())
