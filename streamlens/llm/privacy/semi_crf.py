"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a text into segments and assigns each an entity kind or the outside label. Its
score is the sum of the segment feature weights and the transition weights between adjacent labels.
Dynamic programming over segment boundaries jointly selects the segmentation and the labels.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, repeat
from typing import NamedTuple

import numpy as np

from streamlens.llm.privacy.names import capitalised_segments
from streamlens.llm.privacy.patterns import Span
from streamlens.llm.privacy.segments import Segment, anchored_segments

_OUTSIDE = 0
_LOG_ZERO = -1e9
_LEARNING_RATE = 0.5
_SCORING_BATCH_SIZE = 4096
_logsumexp = np.logaddexp.reduce

Example = tuple[str, Sequence[Span]]


class Lattice:
    """A segmentation lattice with one node per segment boundary.

    Segment arcs come first, followed by outside arcs linking each boundary to the next.
    """

    def __init__(self, segment_ranges: Sequence[Sequence[int]]):
        boundaries, endpoints = np.unique(segment_ranges, return_inverse=True)
        outside_tails = np.arange(len(boundaries) - 1)
        self.n_segments = len(segment_ranges)
        self.n_nodes = len(boundaries)
        self.tails = np.concatenate([endpoints[:, 0], outside_tails])
        self.heads = np.concatenate([endpoints[:, 1], outside_tails + 1])

    def arc_scores(self, segment_scores: np.ndarray) -> np.ndarray:
        """Expand (segments, kinds) scores to (arcs, labels). Label 0 is for outside arcs."""
        scores = np.full((len(self.tails), 1 + segment_scores.shape[1]), _LOG_ZERO)
        scores[: self.n_segments, 1:] = segment_scores
        scores[self.n_segments :, _OUTSIDE] = 0
        return scores

    def best_path(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the (segment index, label) pairs on the Viterbi path.

        The path starts and ends in the outside state.
        """
        labels = np.arange(len(transitions))
        entry_scores = np.tile(transitions[_OUTSIDE], (self.n_nodes, 1))
        best_arcs, prev_labels = np.zeros((2, self.n_nodes, len(labels)), np.int32)
        for node, in_arcs in enumerate(self._grouped(self.heads)[1:], 1):
            path_scores = entry_scores[self.tails[in_arcs]] + scores[in_arcs]
            best_idx = path_scores.argmax(axis=0)
            next_scores = path_scores[best_idx, labels][:, None] + transitions
            best_arcs[node], prev_labels[node] = in_arcs[best_idx], next_scores.argmax(
                axis=0
            )
            entry_scores[node] = next_scores.max(axis=0)
        path, node, label = [], self.n_nodes - 1, _OUTSIDE
        while node:
            label = prev_labels[node, label]
            arc = best_arcs[node, label]
            if label != _OUTSIDE:
                path.append((int(arc), int(label)))
            node = self.tails[arc]
        return path[::-1]

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute (arc, label) marginals and expected transition counts using forward-backward."""
        tables = np.full((4, self.n_nodes, len(transitions)), _LOG_ZERO)
        alpha_start, alpha_end, beta_start, beta_end = tables
        alpha_end[0, _OUTSIDE] = beta_start[-1, _OUTSIDE] = 0
        for node, in_arcs in enumerate(self._grouped(self.heads)):
            if len(in_arcs):
                alpha_end[node] = _logsumexp(
                    alpha_start[self.tails[in_arcs]] + scores[in_arcs]
                )
            alpha_start[node] = _logsumexp(alpha_end[node][:, None] + transitions)
        for node, out_arcs in reversed(list(enumerate(self._grouped(self.tails)))):
            if len(out_arcs):
                beta_start[node] = _logsumexp(
                    scores[out_arcs] + beta_end[self.heads[out_arcs]]
                )
            beta_end[node] = _logsumexp(transitions + beta_start[node], axis=1)
        log_z = alpha_start[-1, _OUTSIDE]
        arc_probs = np.exp(
            alpha_start[self.tails] + scores + beta_end[self.heads] - log_z
        )
        return arc_probs, np.exp(
            alpha_end[:, :, None] + transitions + beta_start[:, None] - log_z
        ).sum(axis=0)

    def counts(
        self, path: dict[int, int], n_labels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed arc and transition counts for ``path``, shaped like :meth:`marginals`."""
        arc_counts = np.zeros((len(self.tails), n_labels))
        transition_counts = np.zeros((n_labels, n_labels))
        arc_by_tail = {self.tails[arc]: arc for arc in path}
        node, prev_label = 0, _OUTSIDE
        while node < self.n_nodes - 1:
            arc = arc_by_tail.get(node, self.n_segments + node)
            label = path.get(arc, _OUTSIDE)
            arc_counts[arc, label] = 1
            transition_counts[prev_label, label] += 1
            node, prev_label = self.heads[arc], label
        transition_counts[prev_label, _OUTSIDE] += 1
        return arc_counts, transition_counts

    def _grouped(self, nodes: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(np.bincount(nodes, minlength=self.n_nodes)).tolist()
        order = np.argsort(nodes, kind="stable")
        return [order[start:end] for start, end in zip([0, *ends], ends)]


class SpanModel(NamedTuple):
    kinds: tuple[str, ...]
    feature_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, text: str, has_anchor: bool = True) -> list[Span]:
        """Return the entity spans in the most likely labelling of ``text``.

        Pass ``has_anchor=False`` to skip the anchor search if the text is known to have none.
        """
        segments = candidate_segments(text, has_anchor)
        candidates = []
        scores = []
        while batch := list(islice(segments, _SCORING_BATCH_SIZE)):
            batch_scores = self._scores(batch)
            for i in np.flatnonzero((batch_scores >= self._least_scores()).any(axis=1)):
                candidates.append(batch[i][:3])
                scores.append(batch_scores[i].tolist())
        if not candidates:
            return []
        lattice = Lattice([(start, next_start) for start, _, next_start in candidates])
        path = lattice.best_path(lattice.arc_scores(np.array(scores)), self.transitions)
        return [
            Span(self.kinds[label - 1], *candidates[arc][:2]) for arc, label in path
        ]

    def _scores(self, segments: list[Segment]) -> np.ndarray:
        features = [segment.features for segment in segments]
        ids = np.fromiter(
            map(self.feature_ids.get, chain.from_iterable(features), repeat(-1)), int
        )
        weights = np.zeros((len(ids), len(self.kinds)))
        is_known = ids >= 0
        weights[is_known] = self.weights.take(ids[is_known], axis=0)
        return np.add.reduceat(weights, np.cumsum([0, *map(len, features[:-1])]))

    def _least_scores(self) -> np.ndarray:
        """Return the pruning threshold for each kind.

        Below it, labelling a segment as outside scores higher regardless of the adjacent labels.
        """
        entry_gain = self.transitions[:, 1:] - self.transitions[:, _OUTSIDE, None]
        exit_gain = self.transitions[1:] - self.transitions[_OUTSIDE]
        return -entry_gain.max(axis=0) - exit_gain.max(axis=1)


def candidate_segments(text: str, has_anchor: bool = True) -> Iterator[Segment]:
    """Return an iterator over all candidate entity segments in ``text``."""
    return chain(
        capitalised_segments(text), anchored_segments(text) if has_anchor else ()
    )


def _group_candidates(text: str) -> list[list[Segment]]:
    """Group overlapping or adjacent candidates so each group can be labelled independently."""
    groups, group_end = [], -1
    for segment in sorted(candidate_segments(text)):
        if segment.start > group_end:
            groups.append([])
        groups[-1].append(segment)
        group_end = max(group_end, segment.after)
    return groups


def train(
    examples: Iterable[Example], kinds: Sequence[str], epochs: int = 2
) -> SpanModel:
    """Fit a model by maximising the conditional likelihood with AdaGrad.

    Annotated spans that do not match a candidate segment are ignored.
    """
    feature_ids: dict[str, int] = {}
    instances = []
    for text, spans in examples:
        labels = {(span.start, span.end): 1 + kinds.index(span.kind) for span in spans}
        for segments in _group_candidates(text):
            segment_indices, feature_indices = np.transpose(
                [
                    (i, feature_ids.setdefault(feature, len(feature_ids)))
                    for i, segment in enumerate(segments)
                    for feature in segment.features
                ]
            )
            gold_path = {
                i: labels[seg[:2]]
                for i, seg in enumerate(segments)
                if seg[:2] in labels
            }
            instances.append(
                (
                    Lattice([(seg.start, seg.after) for seg in segments]),
                    segment_indices,
                    feature_indices,
                    gold_path,
                )
            )

    n_labels = 1 + len(kinds)
    weights = np.zeros((len(feature_ids), len(kinds)))
    transitions = np.zeros((n_labels, n_labels))
    weight_grad_sq_sum = np.full_like(weights, 0.1)
    transition_grad_sq_sum = np.ones_like(transitions)
    rng = np.random.default_rng(0)
    for instance_idx in rng.permutation(np.tile(np.arange(len(instances)), epochs)):
        lattice, segment_indices, feature_indices, gold_path = instances[instance_idx]
        active_ids, columns = np.unique(feature_indices, return_inverse=True)
        design_matrix = np.zeros((lattice.n_segments, len(active_ids)))
        design_matrix[segment_indices, columns] = 1
        expected = lattice.marginals(
            lattice.arc_scores(design_matrix @ weights[active_ids]), transitions
        )
        arc_grad, transition_grad = map(
            np.subtract, lattice.counts(gold_path, n_labels), expected
        )
        # Keep the score of unlabelled text at 0, regardless of how many outside arcs it spans.
        transition_grad[_OUTSIDE, _OUTSIDE] = 0
        weight_grad = design_matrix.T @ arc_grad[: lattice.n_segments, 1:]
        weight_grad_sq_sum[active_ids] += weight_grad**2
        weights[active_ids] += (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum[active_ids])
        )
        transition_grad_sq_sum += transition_grad**2
        transitions += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return SpanModel(tuple(kinds), feature_ids, weights, transitions)
