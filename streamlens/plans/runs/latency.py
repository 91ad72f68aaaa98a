"""Per-run latency metrics computed from result records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if, weighted_mean
from streamlens.functions.clock import SECOND_MS, second_of
from streamlens.operators.lookup import join_lookup
from streamlens.operators.quantiles import (
    STANDARD_PERCENTS,
    compute_exact_summary,
    count_values,
)
from streamlens.operators.running import (
    group_agg,
    cumulative_agg,
    with_running_aggregates,
)
from streamlens.sources.results import read_results
from streamlens.sources.tables import read_table
from streamlens.storage import materialize


def emit_second() -> Column:
    return second_of("emit_ts").alias("epoch_sec")


def compute_latency_per_second(results: DataFrame) -> DataFrame:
    """Return the result count and min, mean, max and total latency per run and emit second."""
    return results.groupBy("run_id", emit_second()).agg(
        F.count("*").alias("result_count"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.sum(F.col("latency_ms").cast("double")).alias("latency_sum"),
    )


def summarize_runs(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the exact count, min, max, mean and five standard quantiles for each of ``runs``."""
    histogram = count_values(results, ["run_id"], "latency_ms")
    summaries = compute_exact_summary(histogram, ["run_id"], STANDARD_PERCENTS)
    return (
        runs.select("run_id", "engine", "usecase")
        .join(
            summaries.withColumnRenamed("value_count", "result_count"), "run_id", "left"
        )
        .fillna({"result_count": 0})
    )


@job
def run_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact latency summary for each run from its raw output files."""
    return summarize_runs(
        read_results(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


def build_latency_timeline(results: DataFrame) -> DataFrame:
    """Return per-second latency with the offset from the run's first result and a running mean."""
    per_second = with_running_aggregates(
        materialize(compute_latency_per_second(results)),
        ["run_id"],
        "epoch_sec",
        first_sec=cumulative_agg(F.min, "epoch_sec"),
        sum_so_far=cumulative_agg(F.sum, "latency_sum"),
        count_so_far=cumulative_agg(F.sum, "result_count"),
    )
    return per_second.select(
        "run_id",
        "epoch_sec",
        (F.col("epoch_sec") - F.col("first_sec")).alias("offset_s"),
        "result_count",
        "min_ms",
        "mean_ms",
        "max_ms",
        (F.col("sum_so_far") / F.col("count_so_far")).alias("running_mean_ms"),
    )


@job
def latency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-second latency time series for each run."""
    return build_latency_timeline(read_results(spark, data_dir))


def compute_latency_breakdown(results: DataFrame) -> DataFrame:
    """Return the mean, median and p95 of queue time (before ingestion) and engine time (after).

    Results with an ``ingest_ts`` of 0 have no ingestion time and are excluded.
    """
    queue_time = F.col("ingest_ts") - F.col("max_ts")
    stages = F.stack(
        F.lit(2),
        F.lit("queue"),
        queue_time,
        F.lit("engine"),
        F.col("latency_ms") - queue_time,
    )
    durations = results.filter(F.col("ingest_ts") != 0).select(
        "run_id", stages.alias("part", "time")
    )
    group_cols = ["run_id", "part"]
    pivoted_stats = (
        F.max(F.when(F.col("part") == stage, F.col(stat))).alias(f"{stage}_{stat}")
        for stage in ("queue", "engine")
        for stat in ("mean_ms", "p50", "p95")
    )
    summaries = compute_exact_summary(
        count_values(durations, group_cols, "time"), group_cols, (50, 95)
    )
    return summaries.groupBy("run_id").agg(
        F.max("value_count").alias("result_count"), *pivoted_stats
    )


@job
def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's latency into sender queue time and engine processing time."""
    return compute_latency_breakdown(read_results(spark, data_dir))


def compute_latency_trends(results: DataFrame) -> DataFrame:
    """Return each run's least-squares slope and correlation of latency against emit time."""
    emit_ts = F.col("emit_ts")
    latency = F.col("latency_ms")
    # Use exact decimal sums: squaring epoch timestamps as doubles loses too much precision.
    x = emit_ts.cast("decimal(17,0)")
    y = latency.cast("decimal(17,0)")
    return results.groupBy("run_id").agg(
        F.count("*").alias("result_count"),
        ((F.max(emit_ts) - F.min(emit_ts)) / SECOND_MS).alias("span_s"),
        (F.try_divide(_co_moment(x, y), _co_moment(x, x)) * SECOND_MS).alias(
            "slope_ms_per_s"
        ),
        F.try_divide(
            _co_moment(x, y), F.sqrt(_co_moment(x, x) * _co_moment(y, y))
        ).alias("correlation"),
    )


@job
def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's latency trend; steady growth indicates an unsustainable load."""
    return compute_latency_trends(read_results(spark, data_dir))


def detect_warmup_end(results: DataFrame) -> DataFrame:
    """Find the first second whose median latency is at or below that of the run's second half."""
    group_cols = ["run_id", "epoch_sec"]
    latencies = results.select("run_id", emit_second(), "latency_ms")
    histogram = materialize(count_values(latencies, group_cols, "latency_ms"))
    midpoints = histogram.groupBy("run_id").agg(
        ((F.min("epoch_sec") + F.max("epoch_sec")) / 2).alias("middle")
    )
    second_half = (
        join_lookup(histogram, midpoints, "run_id", spread_by="value")
        .filter(F.col("epoch_sec") >= F.col("middle"))
        .groupBy("run_id", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    steady_state = compute_exact_summary(second_half, ["run_id"], [50])
    per_second = compute_exact_summary(histogram, group_cols, [50]).join(
        steady_state.select("run_id", F.col("p50").alias("steady_ms")), "run_id"
    )
    first_steady_sec = group_agg(
        F.min, F.when(F.col("p50") <= F.col("steady_ms"), F.col("epoch_sec"))
    )
    is_after_warmup = F.col("epoch_sec") >= F.col("cutoff_sec")
    return (
        with_running_aggregates(
            materialize(per_second),
            ["run_id"],
            "epoch_sec",
            cutoff_sec=first_steady_sec,
        )
        .groupBy("run_id", "steady_ms", "cutoff_sec")
        .agg(
            sum_if(~is_after_warmup, "value_count").alias("warmup_results"),
            sum_if(is_after_warmup, "value_count").alias("kept_results"),
            weighted_mean(
                "mean_ms", F.when(is_after_warmup, F.col("value_count"))
            ).alias("kept_mean_ms"),
        )
    )


@job
def warmup_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's warm-up cutoff and its mean latency excluding the warm-up."""
    return detect_warmup_end(read_results(spark, data_dir))


def _co_moment(a: Column, b: Column) -> Column:
    """Aggregate the sum of ``(a - mean a) * (b - mean b)`` for two integer-valued decimal columns.

    Both are first centered exactly on their rounded means to avoid catastrophic cancellation.
    """
    count = F.count("*")
    center_a, center_b = (F.avg(column).cast("decimal(17,0)") for column in (a, b))
    sum_a = F.sum(a) - count * center_a
    sum_b = F.sum(b) - count * center_b
    sum_products = F.sum(a * b) - center_a * F.sum(b) - center_b * sum_a
    return (
        sum_products.cast("double")
        - sum_a.cast("double") * sum_b.cast("double") / count
    )
