"""Summary statistics for stored latency feeds, which contain one integer per line."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from math import isqrt, sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.quantiles import (
    STANDARD_QUANTILES,
    as_percents,
    estimate_quantiles,
    count_values,
)
from streamlens.sources.latencies import latencies_of, parse_latency_lines
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

RANK_ERROR = 0.0001
OUTLIER_SIGMAS = 3

# A run with at most this many distinct latencies is clipped to convergence in a single task.
MAX_VALUES_PER_TASK = 500_000

_CLIPPED_SCHEMA = """
    run_id long, rounds int, kept long, mean_ms double, stddev_ms double, min_ms long,
    max_ms long"""


def estimate_feed_quantiles(
    lines: DataFrame,
    strict: bool = False,
    quantiles: Sequence[float] = STANDARD_QUANTILES,
) -> DataFrame:
    """Return valid and malformed line counts and approximate ``quantiles`` for each run."""
    return (
        parse_latency_lines(lines, strict)
        .groupBy("run_id")
        .agg(
            F.count("latency_ms").alias("value_count"),
            F.count_if(F.col("latency_ms").isNull()).alias("bad_lines"),
            *estimate_quantiles("latency_ms", RANK_ERROR, as_percents(quantiles)),
        )
    )


@job
def latency_file_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate latency quantiles for each run's feed, by default the five standard ones."""
    return estimate_feed_quantiles(
        read_table(spark, data_dir, "latency_lines"), **options
    )


def sigma_clip_outliers(
    latencies: DataFrame, max_values: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Per run, remove values over three standard deviations from the mean until convergence.

    Operates on histograms using exact integer arithmetic. Runs with more than ``max_values``
    distinct values are clipped in distributed iterations until they converge or fit in one task.
    """
    histogram = materialize(count_values(latencies, ["run_id"], "latency_ms"))
    totals = histogram.groupBy("run_id").agg(F.sum("weight").alias("total"))
    remaining = histogram.withColumn("rounds", F.lit(0))
    converged = []
    while True:
        large_runs = materialize(
            _summarize_histogram(remaining).where(F.col("values") > max_values)
        )
        small_runs = remaining.join(large_runs, "run_id", "left_anti")
        converged.append(
            small_runs.groupBy("run_id").applyInArrow(
                _clip_until_converged, _CLIPPED_SCHEMA
            )
        )
        if large_runs.isEmpty():
            break
        large_runs = materialize(_with_bounds(large_runs))
        is_converged = (F.col("min_ms") >= F.col("low")) & (
            F.col("max_ms") <= F.col("high")
        )
        converged.append(large_runs.where(is_converged).select(*converged[0].columns))
        converged = [materialize(_union(converged))]
        remaining = materialize(
            remaining.join(
                large_runs.where(~is_converged).select("run_id", "low", "high"),
                "run_id",
            )
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .select("run_id", "value", "weight", (F.col("rounds") + 1).alias("rounds"))
        )
    removed_count = (F.col("total") - F.col("kept")).alias("removed")
    clipped = _union(converged).join(totals, "run_id")
    return clipped.select(
        "run_id",
        "rounds",
        "kept",
        removed_count,
        "mean_ms",
        "stddev_ms",
        "min_ms",
        "max_ms",
    )


@job
def clipped_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's latency after removing outliers by iterative sigma clipping."""
    return sigma_clip_outliers(
        latencies_of(read_table(spark, data_dir, "latency_lines"))
    )


def _compute_clipping_stats(count: int, total: int, squares: int) -> dict:
    """Return the mean, standard deviation and inclusive integer clipping bounds."""
    scaled_variance = count * squares - total**2
    scaled_margin = isqrt(OUTLIER_SIGMAS**2 * scaled_variance)
    return {
        "mean_ms": total / count,
        "stddev_ms": sqrt(scaled_variance) / count,
        "low": -((scaled_margin - total) // count),
        "high": (total + scaled_margin) // count,
    }


def _clip_until_converged(histogram: pa.Table) -> pa.Table:
    columns = histogram.sort_by("value").to_pydict()
    values = columns["value"]
    prefix_sums = [
        [
            0,
            *accumulate(
                weight * value**power
                for value, weight in zip(values, columns["weight"])
            ),
        ]
        for power in range(3)
    ]
    start, end, iterations = 0, len(values), columns["rounds"][0]
    while True:
        count, total, squares = (sums[end] - sums[start] for sums in prefix_sums)
        stats = _compute_clipping_stats(count, total, squares)
        if stats["low"] <= values[start] and values[end - 1] <= stats["high"]:
            break
        start = bisect_left(values, stats["low"], start, end)
        end = bisect_right(values, stats["high"], start, end)
        iterations += 1
    return pa.table(
        {
            "run_id": columns["run_id"][:1],
            "rounds": pa.array([iterations], pa.int32()),
            "kept": [count],
            "mean_ms": [stats["mean_ms"]],
            "stddev_ms": [stats["stddev_ms"]],
            "min_ms": [values[start]],
            "max_ms": [values[end - 1]],
        }
    )


def _summarize_histogram(histogram: DataFrame) -> DataFrame:
    value = F.col("value").cast("decimal(15,0)")
    return histogram.groupBy("run_id", "rounds").agg(
        F.count("*").alias("values"),
        F.sum("weight").alias("kept"),
        F.sum(value * F.col("weight")).alias("total"),
        F.sum(value * value * F.col("weight")).alias("squares"),
        F.min("value").alias("min_ms"),
        F.max("value").alias("max_ms"),
    )


def _with_bounds(summaries: DataFrame) -> DataFrame:
    def compute_stats(
        count: pd.Series, total: pd.Series, squares: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(
                _compute_clipping_stats,
                map(int, count),
                map(int, total),
                map(int, squares),
            )
        )

    stats_udf = F.pandas_udf(
        compute_stats, "mean_ms double, stddev_ms double, low long, high long"
    )
    return summaries.withColumn("spread", stats_udf("kept", "total", "squares")).select(
        "*", "spread.*"
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
