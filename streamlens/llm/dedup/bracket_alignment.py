"""Vectorized :func:`alignment.align` for brackets, each treated as a chain of two matching runs.

Periodic text produces dozens of brackets per word, so neighbouring brackets share excerpts and
their wavefronts advance together as the columns of an array.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streamlens.llm.dedup.alignment import X_DROP_EDITS, MAX_GAP_EDITS, Passage
from streamlens.llm.dedup.exact_windows import CODE_BYTES
from streamlens.llm.texts import mix, iter_slices, utf8_bytes

_EXCERPT_COLUMNS = "words", "source_words"
_BRACKET_BYTES = 32
_CHUNK_BYTES = 1 << 17
_UNREACHED = -2
_MAX_RANK = 1 << 60
# Ranks triple with every edit, so renumber them at this interval, well before they overflow.
_RENUMBER_EDITS = 16


class _Stretches(NamedTuple):
    """Pairs of word spans. Each array has one row for the text and one for the source."""

    starts: np.ndarray
    sizes: np.ndarray

    def take(self, mask: np.ndarray) -> "_Stretches":
        return _Stretches(*(field.compress(mask, axis=1) for field in self))

    def distinct(self) -> tuple["_Stretches", np.ndarray]:
        """Return the unique pairs and the inverse indices that map each input pair to them."""
        fields = np.vstack(self)
        order = np.lexsort(fields)
        fields = fields.take(order, axis=1)
        is_first = np.diff(fields, prepend=-1).any(axis=0)
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_first) - 1
        return _Stretches(fields[:2], fields[2:]).take(is_first), inverse


class _WordHashIndex:
    """Word codes followed by their reverse, with n-gram hashes for n = 1, 2, 4, 8..."""

    def __init__(self, codes: np.ndarray, max_length: int):
        self.codes = np.concatenate([codes, codes[::-1]])
        self._hashes = [mix(self.codes.astype(np.uint64), np.uint64(1))]
        for level in range(max_length.bit_length() - 1):
            prev_hashes = self._hashes[-1]
            self._hashes.append(
                mix(mix(prev_hashes, np.uint64(1)), np.roll(prev_hashes, -(1 << level)))
            )

    def backwards(self, ends: np.ndarray, starts: np.ndarray) -> _Stretches:
        return _Stretches(len(self.codes) - ends, ends - starts)

    def equal_words(
        self, text_pos: np.ndarray, source_pos: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(text_pos), np.int32)
        for level, hashes in reversed(list(enumerate(self._hashes))):
            text_hash, source_hash = (
                hashes.take(pos + lengths, mode="clip")
                for pos in (text_pos, source_pos)
            )
            lengths += (
                (text_hash == source_hash) & (lengths + (1 << level) <= limits)
            ) * np.int32(1 << level)
        return lengths


class _Wavefronts:
    """Wavefronts for span pairs: ``places`` is each diagonal's furthest position after ``edits``.

    ``ranks`` breaks ties between diagonals: the lowest-ranked one was reached first.
    """

    def __init__(self, words: _WordHashIndex, spans: _Stretches, ranked: bool = False):
        self._words, self.edits = words, 0
        self.stretches = _Stretches(*(field.astype(np.int32) for field in spans))
        self.numbers = np.arange(spans.starts.shape[1])
        self.places = np.zeros((1, len(self.numbers)), np.int32)
        self.ranks = self.places.astype(np.int64) if ranked else None
        self._slide(self._limits())

    def advance(self, is_active: np.ndarray) -> None:
        """Drop inactive pairs and advance the remaining wavefronts by one edit."""
        self.numbers, self.stretches = self.numbers[is_active], self.stretches.take(
            is_active
        )
        self.edits += 1
        prev_pos = self.places.compress(is_active, axis=1)
        limits = self._limits()
        self.places = np.full(limits.shape, _UNREACHED, np.int32)
        if self.ranks is not None:
            ranks = self.ranks.compress(is_active, axis=1)
            if self.edits % _RENUMBER_EDITS == 0:
                ranks = ranks.argsort(axis=0).argsort(axis=0)
            ranks, self.ranks = 3 * ranks, np.full(limits.shape, _MAX_RANK)
        for op_index, (diag_delta, step) in enumerate(((0, 1), (-1, 1), (1, 0))):
            diags = np.s_[1 + diag_delta : 2 * self.edits + diag_delta]
            next_pos = prev_pos + step
            in_bounds = (next_pos >= 0) & (next_pos <= limits[diags])
            np.maximum(
                self.places[diags], next_pos, out=self.places[diags], where=in_bounds
            )
            if self.ranks is not None:
                np.minimum(
                    self.ranks[diags],
                    ranks + op_index,
                    out=self.ranks[diags],
                    where=in_bounds,
                )
        self._slide(limits)

    def _shifts(self) -> np.ndarray:
        return np.arange(-self.edits, self.edits + 1, dtype=np.int32)[:, None]

    def _limits(self) -> np.ndarray:
        size, source_size = self.stretches.sizes
        return np.minimum(size, source_size - self._shifts())

    def _slide(self, limits: np.ndarray) -> None:
        start, source_start = self.stretches.starts
        text_pos = start + self.places
        source_pos = source_start + self._shifts() + self.places
        codes, source_codes = (
            self._words.codes.take(pos, mode="clip") for pos in (text_pos, source_pos)
        )
        matching = np.flatnonzero(
            (codes == source_codes) & (self.places >= 0) & (self.places < limits)
        )
        positions, *match_starts = (
            arr.take(matching) for arr in (self.places, text_pos, source_pos)
        )
        remaining = limits.take(matching) - positions
        self.places.put(
            matching, positions + self._words.equal_words(*match_starts, remaining)
        )


def align_brackets(
    batches: Iterator[pa.RecordBatch],
    run_words: int,
    min_words: int,
    min_identity: float,
) -> Iterator[pa.RecordBatch]:
    """Yield aligned passages for each row's ``brackets``, dropping nested passages within a row.

    A row's ``words`` begin at ``start`` and its ``source_words`` at ``source_start``. Both include
    ``min_words`` of context around its brackets, which is the maximum extension length.
    """
    for batch in batches:
        byte_offsets = sum(utf8_bytes(batch[name]).offsets for name in _EXCERPT_COLUMNS)
        byte_offsets += (
            batch["brackets"].offsets.to_numpy().astype(np.int64) * _BRACKET_BYTES
        )
        for chunk in (batch[rows] for rows in iter_slices(byte_offsets, _CHUNK_BYTES)):
            row_ids, *fields = _drop_nested_passages(
                _align_chunk(chunk, run_words, min_words, min_identity)
            )
            ids = {name: chunk[name].take(row_ids) for name in ("doc_id", "text_hash")}
            source_ids = {"source_doc_id": chunk["source_doc_id"].take(row_ids)}
            yield pa.record_batch(ids | source_ids | dict(zip(Passage._fields, fields)))


def _align_chunk(
    chunk: pa.RecordBatch, run_words: int, min_words: int, min_identity: float
) -> np.ndarray:
    """Return one column per passage: its row index in ``chunk``, then the ``Passage`` fields."""
    text, source = (utf8_bytes(chunk[name]) for name in _EXCERPT_COLUMNS)
    offsets = np.array([text.offsets, source.offsets + text.offsets[-1]]) // CODE_BYTES
    row_ids = np.repeat(np.arange(len(chunk)), chunk["brackets"].value_lengths())
    origins = (offsets[:, :-1] - np.array([chunk["start"], chunk["source_start"]]))[
        :, row_ids
    ]
    bounds = np.array(
        [chunk["brackets"].flatten().field(name) for name in Passage._fields[:4]]
    )
    # A different text with the same id may be too short for a bracket.
    in_bounds = (origins + bounds[1::2] <= offsets[:, row_ids + 1]).all(axis=0)
    row_ids, origins, bounds = (
        row_ids[in_bounds],
        origins[:, in_bounds],
        bounds[:, in_bounds],
    )
    starts = origins + bounds[0::2]
    ends = origins + bounds[1::2]
    min_starts = np.maximum(starts - min_words, offsets[:, row_ids])
    max_ends = np.minimum(ends + min_words, offsets[:, row_ids + 1])
    codes = np.concatenate([text.values, source.values]).view(np.uint32)
    words = _WordHashIndex(codes, int((max_ends - min_starts).max(initial=0)))

    def count_mismatches(run_starts: np.ndarray) -> np.ndarray:
        return sum(np.not_equal(*codes[run_starts + i]) for i in range(run_words))

    def extend_spans(spans: _Stretches, mask: np.ndarray) -> np.ndarray:
        extensions = np.zeros((3, len(row_ids)), np.int64)
        unique_spans, inverse = spans.take(mask).distinct()
        extensions[:, mask] = _extend_alignments(words, unique_spans, min_identity)[
            :, inverse
        ]
        return extensions

    def build_passages(
        start, end, edits, left_ext, right_ext
    ) -> tuple[np.ndarray, np.ndarray]:
        start = start - left_ext[:2] - origins
        end = end + right_ext[:2] - origins
        length = end[0] - start[0]
        edits = edits + left_ext[2] + right_ext[2]
        is_valid = (length >= min_words) & (length - edits >= min_identity * length)
        return np.array([row_ids, start[0], end[0], start[1], end[1], edits]), is_valid

    head_ends = starts + run_words
    tail_starts = ends - run_words
    all_mask = np.ones(len(row_ids), bool)
    head_edits = count_mismatches(starts)
    tail_edits = count_mismatches(tail_starts)
    gap_edits = _edit_distances(words, _Stretches(head_ends, tail_starts - head_ends))
    left_ext = extend_spans(words.backwards(starts, min_starts), all_mask)
    right_ext = extend_spans(_Stretches(ends, max_ends - ends), all_mask)
    full, full_valid = build_passages(
        starts, ends, head_edits + gap_edits + tail_edits, left_ext, right_ext
    )
    is_split = ~full_valid | (gap_edits > MAX_GAP_EDITS)
    head_right_ext = extend_spans(_Stretches(head_ends, max_ends - head_ends), is_split)
    tail_left_ext = extend_spans(words.backwards(tail_starts, min_starts), is_split)
    heads, head_valid = build_passages(
        starts, head_ends, head_edits, left_ext, head_right_ext
    )
    tails, tail_valid = build_passages(
        tail_starts, ends, tail_edits, tail_left_ext, right_ext
    )
    return np.hstack(
        [
            full[:, ~is_split],
            heads[:, is_split & head_valid],
            tails[:, is_split & tail_valid],
        ]
    )


def _edit_distances(words: _WordHashIndex, spans: _Stretches) -> np.ndarray:
    wavefronts = _Wavefronts(words, spans)
    distances = np.full(len(wavefronts.numbers), MAX_GAP_EDITS + 1)
    for edits in count():
        size, source_size = wavefronts.stretches.sizes
        diag = np.clip(source_size - size, -edits, edits)
        pos = wavefronts.places[edits + diag, np.arange(len(size))]
        is_done = (diag == source_size - size) & (pos == size)
        distances[wavefronts.numbers[is_done]] = edits
        if edits == MAX_GAP_EDITS or is_done.all():
            return distances
        wavefronts.advance(~is_done)


def _extend_alignments(
    words: _WordHashIndex, spans: _Stretches, min_identity: float
) -> np.ndarray:
    """Return the best-scoring extensions as three rows: text length, source length and edits."""
    wavefronts = _Wavefronts(words, spans, ranked=True)
    best = np.zeros((3, len(wavefronts.numbers)), np.int64)
    best_scores = np.full(len(wavefronts.numbers), -np.inf)
    for edits in count():
        pair_ids = wavefronts.numbers
        pos = wavefronts.places.max(axis=0)
        scores = pos * (1 - min_identity) - edits
        improved = np.flatnonzero(scores > best_scores[pair_ids])
        is_furthest = wavefronts.places[:, improved] == pos[improved]
        diag = (
            np.where(is_furthest, wavefronts.ranks[:, improved], _MAX_RANK).argmin(
                axis=0
            )
            - edits
        )
        best[:, pair_ids[improved]] = (
            pos[improved],
            pos[improved] + diag,
            np.full_like(diag, edits),
        )
        best_scores[pair_ids[improved]] = scores[improved]
        exceeds_x_drop = scores < best_scores[pair_ids] - X_DROP_EDITS
        is_done = exceeds_x_drop | (pos == wavefronts.stretches.sizes[0])
        if is_done.all():
            return best
        wavefronts.advance(~is_done)


def _drop_nested_passages(passages: np.ndarray) -> np.ndarray:
    row_ids, start, end, source_start, source_end, edits = passages
    order = np.lexsort((source_end, source_start, edits, -end, start, row_ids))
    running_max_end = np.maximum.accumulate(((row_ids << 32) + end)[order])
    return passages[:, order[np.diff(running_max_end, prepend=-1) > 0]]
