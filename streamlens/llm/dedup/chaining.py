"""Collinear chaining of the seed matches between one document and one source."""

from typing import NamedTuple

# Penalty per skipped word in either text; each matched word scores 1.
GAP_COST = 0.1

_NO_PREDECESSOR = (float("-inf"), -1)


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in the document and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class MaxFenwickTree:
    """A Fenwick tree that returns the maximum entry at or below a rank in logarithmic time."""

    def __init__(self, size: int):
        self._nodes = [_NO_PREDECESSOR] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        rank += 1
        while rank < len(self._nodes):
            self._nodes[rank] = max(self._nodes[rank], entry)
            rank += rank & -rank

    def best(self, rank: int) -> tuple[float, int]:
        entry, rank = _NO_PREDECESSOR, rank + 1
        while rank:
            entry = max(entry, self._nodes[rank])
            rank -= rank & -rank
        return entry


def score_chains(matches: list[Match]) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, and its predecessor's index or -1.

    A match can follow any match that ends before it starts in both texts. The sweep runs over
    document positions, and the tree is indexed by source position. The gap cost is linear, so it
    splits into one term per match and the best predecessor is a prefix maximum.
    """
    positions = sorted(
        {position for m in matches for position in (m.source_start, m.source_end)}
    )
    ranks = {position: rank for rank, position in enumerate(positions)}
    end_events = [(match.end, False, index) for index, match in enumerate(matches)]
    start_events = [(match.start, True, index) for index, match in enumerate(matches)]
    tree = MaxFenwickTree(len(positions))
    scores = [_NO_PREDECESSOR] * len(matches)
    for _, is_start, index in sorted(end_events + start_events):
        match = matches[index]
        if is_start:
            adjusted_score, predecessor = tree.best(ranks[match.source_start])
            gain = adjusted_score - GAP_COST * (match.start + match.source_start)
            scores[index] = (
                (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
            )
        else:
            adjusted_score = scores[index][0] + GAP_COST * (
                match.end + match.source_end
            )
            tree.offer(ranks[match.source_end], (adjusted_score, index))
    return scores


def build_chains(matches: list[Match]) -> list[list[Match]]:
    """Partition the matches into disjoint chains, best first."""
    if len(matches) == 1:
        return [matches]
    scores = score_chains(matches)
    visited = set()
    chains = []
    for index in sorted(range(len(matches)), key=lambda index: -scores[index][0]):
        chain = []
        while index >= 0 and index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            chains.append(chain[::-1])
    return chains
