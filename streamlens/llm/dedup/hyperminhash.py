"""NumPy implementation of HyperMinHash sketches (Yu and Weber, 2017) for sets of 64-bit hashes.

The leading bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash
like a floating-point number: the count of leading zeros and the ten bits after the first set bit.
A larger register value represents a smaller hash, and 0 marks an empty bucket.
"""

from typing import NamedTuple

import numpy as np

from streamlens.llm.texts import Ragged, mix

BUCKET_BITS = 8
MANTISSA_BITS = 10
REGISTERS = 1 << BUCKET_BITS

_FRACTION_BITS = 52
_STANDARD_ERRORS = 5


class Banding(NamedTuple):
    """LSH banding: two sets are candidates if all ``rows`` registers match in any of ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Choose the longest bands that stay within ``false_negative_rate`` at this similarity."""
        for rows in range(16, 0, -1):
            if (1 - similarity**rows) ** (REGISTERS // rows) <= false_negative_rate:
                return cls(REGISTERS // rows, rows)
        raise ValueError(
            f"{REGISTERS} registers cannot find a similarity of {similarity}"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per sketch and band, seeded with the band index."""
        band_registers = _densify(registers)[:, : self.bands * self.rows].astype(
            np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            keys = mix(keys, band_registers[:, row :: self.rows])
        return keys.view(np.int64)


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of registers for each set."""
    buckets = (sets.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    fractions = sets.values & np.uint64((1 << _FRACTION_BITS) - 1) | np.uint64(1)
    significands, exponents = np.frexp(fractions.astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponents
    mantissas = ((2 * significands - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    values = ((leading_zeros + 2) << MANTISSA_BITS) - 1 - mantissas
    registers = np.zeros(len(sets.sizes()) * REGISTERS, np.uint16)
    np.maximum.at(
        registers, sets.owners() * REGISTERS + buckets, values.astype(np.uint16)
    )
    return registers.reshape(-1, REGISTERS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and non-empty bucket count for each sketch pair."""
    n_nonempty = np.count_nonzero(left | right, axis=1)
    n_equal = np.count_nonzero(left == right, axis=1) - (REGISTERS - n_nonempty)
    return (
        n_equal - expected_collisions(left_sizes, right_sizes)
    ) / n_nonempty, n_nonempty


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, n_nonempty: np.ndarray
) -> np.ndarray:
    """Return whether each estimate could reach ``threshold`` within the margin of error."""
    standard_error = np.sqrt(threshold * (1 - threshold) / n_nonempty)
    return estimates >= threshold - _STANDARD_ERRORS * standard_error - 1 / n_nonempty


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed. For each count of leading zeros, the product
    of the two densities is integrated over its range and multiplied by the width of a mantissa.
    """
    left_rate = left_sizes[:, None] / REGISTERS
    right_rate = right_sizes[:, None] / REGISTERS
    bin_edges = 0.5 ** np.arange(32)
    mass = (
        np.diff(np.exp(-(left_rate + right_rate) * bin_edges))
        * left_rate
        * right_rate
        / (left_rate + right_rate)
    )
    return REGISTERS * mass @ (bin_edges[1:] / (1 << MANTISSA_BITS))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order.

    Otherwise all short texts would collide on their empty bands.
    """
    bucket_ids = np.arange(REGISTERS, dtype=np.uint64)
    probe_orders = np.argsort(
        mix(mix(bucket_ids[:, None], np.uint64(1)), bucket_ids), axis=1
    )
    densified = registers.astype(np.uint32)
    set_indices, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for attempt in range(REGISTERS):
        if not len(set_indices):
            break
        probed_buckets = probe_orders[buckets, attempt]
        probed_values = registers[set_indices, probed_buckets]
        densified[set_indices, buckets] = probed_values
        set_indices = set_indices[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return densified
