"""Word-level alignment of a match chain: gap filling between matches and extension at both ends.

Both use the wavefront edit distance algorithm (Ukkonen, 1985), whose cost is quadratic in the
number of edits and only linear in the number of words.
"""

from collections.abc import Iterator
from operator import ne
from typing import NamedTuple

from streamlens.llm.dedup.chaining import Match

# A gap that needs more edits than this is treated as unrelated text and ends the passage.
MAX_GAP_EDITS = 16
# X-drop threshold: extension stops when its score falls more than this many edits below its best.
X_DROP_EDITS = 5

_LOOKAHEAD_WORDS = 16

Words = list[int]


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def align(
    words: Words, source: Words, chain: list[Match], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield aligned passages along ``chain``, splitting low-identity ones at the costliest gap."""
    match_edits = [
        sum(
            map(
                ne,
                words[match.start : match.end],
                source[match.source_start : match.source_end],
            )
        )
        for match in chain
    ]
    gap_edits = [
        edit_distance(
            words[left.end : right.start], source[left.source_end : right.source_start]
        )
        for left, right in zip(chain, chain[1:])
    ]
    reversed_words = words[::-1]
    reversed_source = source[::-1]
    splits = [i + 1 for i, edits in enumerate(gap_edits) if edits > MAX_GAP_EDITS]
    segments = list(zip([0, *splits], [*splits, len(chain)]))
    while segments:
        first, end = segments.pop()
        head, tail = chain[first], chain[end - 1]
        reversed_starts = len(words) - head.start, len(source) - head.source_start
        left_ext = _extend_alignment(
            reversed_words, reversed_source, *reversed_starts, min_identity
        )
        right_ext = _extend_alignment(
            words, source, tail.end, tail.source_end, min_identity
        )
        passage = Passage(
            head.start - left_ext[0],
            tail.end + right_ext[0],
            head.source_start - left_ext[1],
            tail.source_end + right_ext[1],
            sum(match_edits[first:end])
            + sum(gap_edits[first : end - 1])
            + left_ext[2]
            + right_ext[2],
        )
        length = passage.end - passage.start
        if length >= min_words and length - passage.edits >= min_identity * length:
            yield passage
        elif length >= min_words and end - first > 1:
            split = 1 + max(range(first, end - 1), key=gap_edits.__getitem__)
            segments += [(first, split), (split, end)]


def edit_distance(words: Words, source: Words) -> int:
    """Return the word-level Levenshtein distance, capped at ``MAX_GAP_EDITS + 1``."""
    if (
        max(abs(len(words) - len(source)), len(set(words).difference(source)))
        > MAX_GAP_EDITS
    ):
        return MAX_GAP_EDITS + 1
    for edits, wavefront in zip(
        range(MAX_GAP_EDITS + 1), _iter_wavefronts(words, source, 0, 0)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return MAX_GAP_EDITS + 1


def _extend_alignment(
    words: Words, source: Words, start: int, source_start: int, min_identity: float
) -> tuple[int, int, int]:
    """Return the best-scoring extension as (text length, source length, edits).

    An edit must be followed by enough matching words to maintain ``min_identity``.
    """
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(
        _iter_wavefronts(words, source, start, source_start)
    ):
        diag, pos = max(wavefront.items(), key=lambda entry: entry[1])
        score = (pos - start) * (1 - min_identity) - edits
        if score > best_score or not edits:
            best = (pos - start, pos + diag - source_start, edits)
            best_score = score
        if score < best_score - X_DROP_EDITS or pos == len(words):
            break
        if not edits and _is_hopeless(
            words, source, start, pos, pos + diag, min_identity
        ):
            break
    return best


def _is_hopeless(
    words: Words,
    source: Words,
    start: int,
    end: int,
    source_end: int,
    min_identity: float,
) -> bool:
    """Check whether a short lookahead proves edits cannot improve the exact extension to ``end``.

    Each word missing from the source window costs an edit, which gives an upper bound on the score.
    """
    source_window = set(source[source_end : source_end + 2 * _LOOKAHEAD_WORDS])
    best_score = (end - start) * (1 - min_identity)
    edits = 0
    for pos in range(end, end + _LOOKAHEAD_WORDS):
        if pos < len(words) and words[pos] in source_window:
            continue
        score = (pos - start) * (1 - min_identity) - max(edits, 1)
        if score > best_score:
            return False
        if score < best_score - X_DROP_EDITS or pos == len(words):
            return True
        edits += 1
    return False


def _iter_wavefronts(
    words: Words, source: Words, start: int, source_start: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``words`` reached on each diagonal with 0, 1, 2... edits."""
    n_words, n_source = len(words), len(source)
    wavefront = {source_start - start: start}
    while wavefront:
        for diag, pos in wavefront.items():
            limit = min(n_words, n_source - diag)
            while pos < limit and words[pos] == source[pos + diag]:
                pos += 1
            wavefront[diag] = pos
        yield wavefront
        next_wavefront: dict[int, int] = {}
        for diag, pos in wavefront.items():
            for next_diag, next_pos in (
                (diag, pos + 1),
                (diag - 1, pos + 1),
                (diag + 1, pos),
            ):
                if (
                    next_wavefront.get(next_diag, -1)
                    < next_pos
                    <= min(n_words, n_source - next_diag)
                ):
                    next_wavefront[next_diag] = next_pos
        wavefront = next_wavefront
