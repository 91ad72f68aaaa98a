"""Cluster worker host monitor samples into typical CPU states with k-means.

Samples are first aggregated into distinct weighted points. Centres are initialized from a coarse,
fixed-size grid over these points; Lloyd's algorithm then runs on all points in Spark. All sums are
over integers, so unlike MLlib's k-means the result does not depend on partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import int_div
from streamlens.sources.monitor import read_host_samples
from streamlens.storage import materialize

CPU_COLUMNS = ("us", "sy", "wa")
NUM_STATES = 4

GRID_CELLS_PER_AXIS = 24
KMEANS_RESTARTS = 16

# Convergence threshold: iteration stops when no centre moves farther than this. A point's distance
# to its own cluster mean then exceeds its distance to the nearest mean by at most twice this value.
TOLERANCE = 0.2


def with_states(samples: DataFrame, num_states: int = NUM_STATES) -> DataFrame:
    """Add ``state_no``, a zero-based cluster label ordered by ascending mean ``us``, ``sy``, ``wa``."""
    points = materialize(
        samples.groupBy(*CPU_COLUMNS).agg(F.count("*").alias("weight"))
    )
    cells, weights = _aggregate_to_grid(points)
    if not len(cells):
        return samples.withColumn("state_no", F.lit(0))
    centres = _initialize_centres(cells, weights, num_states)
    while True:
        means, _ = _compute_group_means(
            points, _find_nearest_centre(centres)["cluster"]
        )
        if len(means) < num_states and (
            farthest_point := _find_farthest_point(points, means)
        ):
            centres = np.vstack([means, farthest_point])
        elif (
            len(means) < len(centres)
            or np.linalg.norm(means - centres, axis=1).max() > TOLERANCE
        ):
            centres = means
        else:
            break
    state_labels = np.lexsort(means.T[::-1]).argsort().tolist()
    return samples.withColumn(
        "state_no", F.get(F.lit(state_labels), _find_nearest_centre(centres)["cluster"])
    )


@job
def host_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster monitor samples into four CPU states, such as idle, busy, saturated and waiting."""
    return with_states(
        read_host_samples(spark, data_dir).select("host", "line_no", *CPU_COLUMNS)
    )


def _find_nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``cluster`` index."""

    def build_candidate(cluster: int, centre: list[float]) -> Column:
        offsets = [
            F.col(axis) - coordinate for axis, coordinate in zip(CPU_COLUMNS, centre)
        ]
        distance = sum(offset * offset for offset in offsets)
        return F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))

    return F.array_min(
        F.array(*(build_candidate(*item) for item in enumerate(centres.tolist())))
    )


def _compute_group_means(
    points: DataFrame, group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean and weight, sorted by key. The number of groups must be bounded."""
    weighted_sums = (
        F.sum(F.col(axis).cast("decimal(18,0)") * F.col("weight"))
        for axis in CPU_COLUMNS
    )
    rows = sorted(
        points.groupBy(group_key).agg(F.sum("weight"), *weighted_sums).collect()
    )
    totals = np.array([row[1:] for row in rows], dtype=float).reshape(
        -1, 1 + len(CPU_COLUMNS)
    )
    return totals[:, 1:] / totals[:, :1], totals[:, 0]


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> tuple | None:
    """Return the point farthest from its nearest centre, or None if every point is a centre."""
    distance, *point = points.agg(
        F.max(F.struct(_find_nearest_centre(centres)["distance"], *CPU_COLUMNS))
    ).first()[0]
    return tuple(point) if distance > 0 else None


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ranges = points.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in CPU_COLUMNS)
    ).first()

    def bucketize(axis: str, low: int | None, high: int | None) -> Column:
        width = ((high or 0) - (low or 0)) // GRID_CELLS_PER_AXIS + 1
        return int_div(F.col(axis) - (low or 0), width)

    return _compute_group_means(
        points,
        F.array(
            *(bucketize(axis, *bounds) for axis, bounds in zip(CPU_COLUMNS, ranges))
        ),
    )


def _initialize_centres(
    cells: np.ndarray, weights: np.ndarray, num_states: int
) -> np.ndarray:
    """Return the lowest-inertia centres from several seeded k-means++ runs on the grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def compute_inertia(centres: np.ndarray) -> float:
        return weights @ squared_distances(centres).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = cells[:0], weights
        while len(centres) < min(num_states, len(cells)):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        while True:
            assignments = squared_distances(centres).argmin(axis=1)
            member_weights = (assignments == np.unique(assignments)[:, None]) * weights
            new_centres = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if compute_inertia(new_centres) >= compute_inertia(centres):
                return centres
            centres = new_centres

    return min((run_kmeans() for _ in range(KMEANS_RESTARTS)), key=compute_inertia)
