"""Change point detection that splits each run into latency phases, such as warm-up and overload.

A run's series has one point per second, its mean latency. The optimal segmentation minimizes the
total cost, where a phase costs its squared error plus a penalty. The search takes quadratic time in
a single task, so long series are pruned first. Spark aggregates them into coarse *segments*; cost
bounds prove that most of these contain no optimal split; the rest are subdivided and re-evaluated.
Pruning does not change the result.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import bounded_mean
from streamlens.functions.numbers import ceil_div, floor_div
from streamlens.operators.lookup import join_lookup
from streamlens.plans.runs.latency import compute_latency_per_second
from streamlens.session import parallelism
from streamlens.sinks.tables import create_local_df
from streamlens.sources.results import read_results
from streamlens.storage import materialize

# Penalty per phase, as a fraction of the series' total squared error.
PHASE_PENALTY = 0.05

# Series with more points than this are pruned, starting from this many segments.
MAX_POINTS = 2048
SPLIT_FACTOR = 16

# Costs within this fraction of the total squared error are treated as equal.
_TIE_TOLERANCE = 1e-11

_SEGMENT_COLUMNS = ["run_id", "first_sec", "last_sec", "points", "level_ms", "error"]
_EVALUATED_SEGMENT_SCHEMA = """
    run_id long, first_sec long, last_sec long, points long, level_ms double, error double,
    stretch long, may_hold_cut boolean"""
_PHASE_SCHEMA = """
    run_id long, phase_no int, first_sec long, last_sec long, points long, level_ms double"""


def phases(
    results: DataFrame, penalty: float = PHASE_PENALTY, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return each run's optimal phases, breaking ties by fewest phases, then earliest splits."""
    points = compute_latency_per_second(results).select(
        "run_id", "epoch_sec", "epoch_sec", F.lit(1).cast("long"), "mean_ms", F.lit(0.0)
    )
    segments = _prune_split_candidates(
        materialize(points.toDF(*_SEGMENT_COLUMNS)), penalty, max_points
    )
    # The data is small but CPU-intensive, so Spark must not coalesce it into a few partitions.
    runs = segments.repartition(parallelism(results.sparkSession), "run_id").groupBy(
        "run_id"
    )
    return runs.applyInArrow(
        lambda run: _SegmentSeries(run, penalty).phases(), _PHASE_SCHEMA
    )


@job
def latency_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into phases with distinct latency levels, numbered in time order."""
    return phases(read_results(spark, data_dir))


def _prune_split_candidates(
    points: DataFrame, penalty: float, max_points: int
) -> DataFrame:
    """Collapse most points of long series into segments that contain no optimal split."""
    spans = materialize(
        points.groupBy("run_id")
        .agg(
            F.count("*").alias("size"),
            (F.max("last_sec") - F.min("first_sec")).alias("span"),
        )
        .filter(F.col("size") > max_points)
    )
    max_span = spans.agg(F.max("span")).first()[0]
    if max_span is None:
        return points

    candidates = join_lookup(points, spans, "run_id", spread_by="first_sec")
    pruned = create_local_df(points.sparkSession, [], _EVALUATED_SEGMENT_SCHEMA)
    num_segments = max_points
    while num_segments < max_span:
        candidates = candidates.withColumn(
            "stretch", floor_div("first_sec", ceil_div("span", num_segments))
        )
        coarse_segments = candidates.groupBy("run_id", "stretch").agg(
            F.min("first_sec").alias("first_sec"),
            F.max("last_sec").alias("last_sec"),
            F.count("*").alias("points"),
            bounded_mean("level_ms", "points").alias("level_ms"),
            (F.var_pop("level_ms") * F.count("*")).alias("error"),
            F.lit(True).alias("may_hold_cut"),
        )
        evaluated = materialize(
            pruned.unionByName(coarse_segments)
            .groupBy("run_id")
            .applyInArrow(
                lambda run: _SegmentSeries(run, penalty).judged(),
                _EVALUATED_SEGMENT_SCHEMA,
            )
        )
        pruned = evaluated.filter(~F.col("may_hold_cut"))
        candidates = candidates.join(
            evaluated.filter("may_hold_cut"), ["run_id", "stretch"], "left_semi"
        )
        num_segments *= SPLIT_FACTOR
    short_series = points.join(spans, "run_id", "left_anti")
    return short_series.union(candidates.select(*_SEGMENT_COLUMNS)).union(
        pruned.select(*_SEGMENT_COLUMNS)
    )


class _SegmentSeries:
    """One run's segments in time order. Boundary ``i`` is the start of segment ``i``."""

    def __init__(self, segments: pa.Table, penalty: float):
        self.stretches = segments.sort_by("first_sec")
        self.size = self.stretches.num_rows
        self.points, self.levels, errors = map(
            self._column, ("points", "level_ms", "error")
        )
        deviations = self.levels - np.average(self.levels, weights=self.points)
        moments = [
            self.points,
            self.points * deviations,
            self.points * deviations**2 + errors,
        ]
        self.sums = np.pad(np.cumsum(moments, axis=1), ((0, 0), (1, 0)))
        total_error = self.sums[2, -1] or 1.0
        self.penalty = penalty * total_error
        self.tie = _TIE_TOLERANCE * total_error

    def phases(self) -> pa.Table:
        """Return the optimal phases, splitting only at segment boundaries."""
        _, next_split = self._costs_to_end(self.sums, np.zeros(self.size, bool))
        splits = [0]
        while splits[-1] < self.size:
            splits.append(next_split[splits[-1]])
        starts, ends = np.array(list(pairwise(splits))).T
        point_counts = np.add.reduceat(self.points, starts)
        return pa.table(
            {
                "run_id": self._column("run_id")[starts],
                "phase_no": np.arange(1, len(splits), dtype=np.int32),
                "first_sec": self._column("first_sec")[starts],
                "last_sec": self._column("last_sec")[ends - 1],
                "points": point_counts,
                "level_ms": np.add.reduceat(self.points * self.levels, starts)
                / point_counts,
            }
        )

    def judged(self) -> pa.Table:
        """Clear ``may_hold_cut`` where the cost lower bound exceeds the best boundary-only cost."""
        is_candidate = self._column("may_hold_cut")
        upper_bound = self._costs_to_end(self.sums, np.zeros(self.size, bool))[0][0]
        suffix_costs = self._costs_to_end(self.sums, is_candidate)[0]
        prefix_costs = self._costs_to_end(-self.sums[:, ::-1], is_candidate[::-1])[0][
            ::-1
        ]
        is_viable = is_candidate & (
            prefix_costs[:-1] + suffix_costs[1:] <= upper_bound + 100 * self.tie
        )
        summaries = self.stretches.drop_columns("may_hold_cut")
        return summaries.append_column("may_hold_cut", [is_viable])

    def _costs_to_end(
        self, prefix_sums: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum remaining cost and the next split position for each boundary.

        A segment flagged in ``is_candidate`` adds no error when a phase ends at it. This gives a
        lower bound on the cost of a split anywhere inside that segment.
        """
        suffix_costs = np.full(self.size + 1, self.penalty)
        next_split = np.zeros(self.size + 1, int)
        cost_after_split = np.zeros(self.size + 1)
        phase_count = np.zeros(self.size + 1, int)
        for start in reversed(range(self.size)):
            point_counts, total, sum_squares = (
                prefix_sums[:, start + 1 :] - prefix_sums[:, start, None]
            )
            costs = (
                sum_squares - total**2 / point_counts + cost_after_split[start + 1 :]
            )
            min_cost = costs.min()
            best_splits = start + 1 + np.flatnonzero(costs <= min_cost + self.tie)
            next_split[start] = best_splits[phase_count[best_splits].argmin()]
            phase_count[start] = phase_count[next_split[start]] + 1
            if is_candidate[start]:
                min_cost = min(min_cost, suffix_costs[start + 1])
            suffix_costs[start] += min_cost
            cost_after_split[start] = suffix_costs[start + is_candidate[start]]
        return suffix_costs, next_split

    def _column(self, name: str) -> np.ndarray:
        return self.stretches[name].to_numpy()
