"""Compare shingle sets tile by tile to avoid materializing a row per pair.

A tile is a ``left`` and a ``right`` list of set sketches, both of bounded size. Candidate pairs
are selected by estimated Jaccard similarity. Each set in a candidate pair is then fetched once per
tile, the pairs are verified against the full sets, and the task emits only a spanning forest of
the verified pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.dedup.hyperminhash import estimate_jaccard, may_reach_threshold
from streamlens.llm.texts import to_python_list, utf8_bytes

_PAIR_CHUNK_SIZE = 4096
_PAIRS_PER_BATCH = 50_000


class _Sketches(NamedTuple):
    nodes: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    registers: np.ndarray
    bands: np.ndarray


def find_verified_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``left, right`` edges spanning the connected components of similar pairs in ``tiles``.

    ``tiles`` has columns ``tile``, ``band``, ``left`` and ``right``; the last two are arrays of
    ``node, group, n_shingles, registers, bands`` structs. ``shingle_sets`` has the sorted
    ``shingles`` of each ``node``. Pairs in the same group are skipped, as are pairs that already
    collide in a band before ``band``.
    """
    exact_threshold = Fraction(str(threshold))
    candidates = tiles.mapInArrow(
        lambda batches: _screen_candidates(batches, threshold),
        "tile binary, node binary, place int, partners array<int>",
    )
    members = F.collect_list(F.struct("node", "place", "partners", "shingles")).alias(
        "members"
    )
    return (
        candidates.join(shingle_sets.hint("merge"), "node")
        .groupBy("tile")
        .agg(members)
        .mapInArrow(
            lambda batches: _verify_candidates(batches, exact_threshold),
            "left binary, right binary",
        )
    )


def _screen_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Emit one row per set in a candidate pair, with its own and its neighbours' tile positions."""
    column_names = ["tile", "node", "place", "partners"]
    rows, n_pairs = [], 0
    for batch in batches:
        sides = _iter_sketches(batch["left"]), _iter_sketches(batch["right"])
        for tile, band, left, right in zip(
            to_python_list(batch["tile"]), batch["band"].tolist(), *sides
        ):
            left_indices, right_indices = _find_candidate_pairs(
                left, right, band, threshold
            ).astype(np.int32)
            right_indices += 0 if left.nodes[0] == right.nodes[0] else len(left.nodes)
            nodes = np.concatenate([left.nodes, right.nodes])
            positions = np.union1d(left_indices, right_indices)
            neighbour_positions = np.split(
                right_indices, np.searchsorted(left_indices, positions[1:])
            )
            rows += zip(repeat(tile), nodes[positions], positions, neighbour_positions)
            n_pairs += len(left_indices)
            if n_pairs >= _PAIRS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), column_names)
                rows, n_pairs = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), column_names)


def _iter_sketches(sketch_lists: pa.ListArray) -> Iterator[_Sketches]:
    members = sketch_lists.flatten()
    columns = _Sketches(
        members.field("node").to_numpy(zero_copy_only=False),
        members.field("group").to_numpy(zero_copy_only=False),
        members.field("n_shingles").to_numpy(),
        utf8_bytes(members.field("registers"))
        .values.view(np.uint16)
        .reshape(len(members), -1),
        members.field("bands").flatten().to_numpy().reshape(len(members), -1),
    )
    ends = np.cumsum(sketch_lists.value_lengths()).tolist()
    for start, end in zip([0, *ends], ends):
        yield _Sketches(*(column[start:end] for column in columns))


def _find_candidate_pairs(
    left: _Sketches, right: _Sketches, band: int, threshold: float
) -> np.ndarray:
    """Return candidate pairs as a (2, n) array of left indices (ascending) and right indices."""
    is_eligible = left.groups[:, None] != right.groups
    if left.nodes[0] == right.nodes[0]:
        is_eligible = np.triu(is_eligible)
    pairs = np.argwhere(
        is_eligible & (left.bands[:, None, :band] != right.bands[:, :band]).all(axis=2)
    )
    is_candidate = np.zeros(len(pairs), bool)
    for start in range(0, len(pairs), _PAIR_CHUNK_SIZE):
        left_indices, right_indices = pairs[start : start + _PAIR_CHUNK_SIZE].T
        sketches = left.registers[left_indices], right.registers[right_indices]
        estimates = estimate_jaccard(
            *sketches, left.sizes[left_indices], right.sizes[right_indices]
        )
        is_candidate[start : start + _PAIR_CHUNK_SIZE] = may_reach_threshold(
            threshold, *estimates
        )
    return pairs[is_candidate].T


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"left": pa.binary(), "right": pa.binary()})
    for batch in batches:
        edges = [
            {"left": left, "right": right}
            for members in batch["members"]
            for left, right in _iter_spanning_edges(members.values, threshold)
        ]
        yield pa.RecordBatch.from_pylist(edges, schema)


def _iter_spanning_edges(
    members: pa.StructArray, threshold: Fraction
) -> Iterator[tuple[bytes, bytes]]:
    nodes = to_python_list(members.field("node"))
    positions = members.field("place").to_numpy()
    sort_order = np.argsort(positions)
    shingle_sets = [
        shingles.view(np.uint64)
        for shingles in utf8_bytes(members.field("shingles")).lists()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    component_ids = np.arange(len(nodes))
    for current, neighbour_positions in enumerate(members.field("partners")):
        neighbours = sort_order[
            np.searchsorted(
                positions, neighbour_positions.values.to_numpy(), sorter=sort_order
            )
        ]
        neighbours = neighbours[component_ids[neighbours] != component_ids[current]]
        if not len(neighbours):
            continue
        shingles, neighbour_shingles = shingle_sets[current], np.concatenate(
            [shingle_sets[neighbour] for neighbour in neighbours]
        )
        is_shared = (
            shingles.take(np.searchsorted(shingles, neighbour_shingles), mode="clip")
            == neighbour_shingles
        )
        starts = np.cumsum(sizes[neighbours]) - sizes[neighbours]
        intersection_sizes = np.add.reduceat(is_shared, starts, dtype=np.int64)
        union_sizes = len(shingles) + sizes[neighbours] - intersection_sizes
        for neighbour in neighbours[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]:
            if component_ids[neighbour] != component_ids[current]:
                component_ids[component_ids == component_ids[neighbour]] = (
                    component_ids[current]
                )
                yield nodes[current], nodes[neighbour]
