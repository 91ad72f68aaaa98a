"""Latency comparisons across engines, workloads and repeated runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if
from streamlens.functions.numbers import floor_div, floor_to
from streamlens.operators.quantiles import (
    compute_exact_summary,
    percent_name,
    value_at_percent,
    count_values,
)
from streamlens.operators.running import (
    before,
    group_agg,
    cumulative_agg,
    with_running_aggregates,
)
from streamlens.sinks.tables import IDS_PER_PARTITION, MergedTable
from streamlens.sources.results import read_results
from streamlens.sources.tables import read_table
from streamlens.storage import Location, materialize, new_temp_path

BUCKET_MS = 100
TAIL_PERCENTS = (50, 95, 99)

# A KLL sketch of this size has a rank error of about 0.13% and takes at most about 50 KB.
SKETCH_SIZE = 2048

_WORKLOAD_COLUMNS = ["engine", "usecase"]
_CONDITION_COLUMNS = ["usecase", "workers", "offered_rate"]
_SETTING_COLUMNS = ["engine", *_CONDITION_COLUMNS, "window_ms", "slide_ms"]


def compute_workload_histogram(
    results: DataFrame, runs: DataFrame, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """Return each latency bucket's result count and cumulative share, per engine and use case."""
    buckets = (
        count_values(results, ["run_id"], floor_to("latency_ms", bucket_ms))
        .join(runs, "run_id")
        .groupBy(*_WORKLOAD_COLUMNS, F.col("value").alias("bucket_ms"))
        .agg(F.sum("weight").alias("result_count"))
    )
    cumulative_counts = with_running_aggregates(
        buckets,
        _WORKLOAD_COLUMNS,
        "bucket_ms",
        seen=cumulative_agg(F.sum, "result_count"),
        total=group_agg(F.sum, "result_count"),
    )
    cumulative_share = (F.col("seen") / F.col("total")).alias("cumulative_share")
    return cumulative_counts.select(*buckets.columns, cumulative_share)


@job
def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency distribution per engine and workload across all runs."""
    return compute_workload_histogram(*_read_results_and_runs(spark, data_dir))


def rank_engines(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Pool each engine's finished runs under equal conditions, and rank the engines by ``p95``."""
    group_cols = [*_CONDITION_COLUMNS, "engine"]
    run_histograms = materialize(count_values(results, ["run_id"], "latency_ms"))
    finished_runs = _filter_finished_with_results(runs, run_histograms)
    pooled = run_histograms.join(runs.filter(F.col("end_ts").isNotNull()), "run_id")
    histogram = pooled.groupBy(*group_cols, "value").agg(
        F.sum("weight").alias("weight")
    )
    summaries = compute_exact_summary(histogram, group_cols, TAIL_PERCENTS).drop(
        "min_ms", "max_ms"
    )
    return (
        finished_runs.groupBy(*group_cols)
        .agg(F.count("*").alias("run_count"))
        .join(summaries.withColumnRenamed("value_count", "result_count"), group_cols)
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy(*_CONDITION_COLUMNS).orderBy("p95")),
        )
    )


@job
def engine_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the engines by tail latency under the same workload, cluster size and offered rate."""
    return rank_engines(*_read_results_and_runs(spark, data_dir))


def compare_with_previous(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run with the previous run that used the same settings.

    Returns both median latencies and the Kolmogorov-Smirnov distance between the distributions.
    """
    histogram = materialize(count_values(results, ["run_id"], "latency_ms"))
    comparable_runs = _filter_finished_with_results(runs, histogram).select(
        "run_id", "start_ts", *_SETTING_COLUMNS
    )
    with_previous = with_running_aggregates(
        materialize(comparable_runs),
        _SETTING_COLUMNS,
        "start_ts",
        ties=["run_id"],
        previous=before(F.max, F.struct("start_ts", "run_id")),
    )
    pair_keys = ["run_id", "previous_run_id"]
    pair_members = (
        with_previous.filter(F.col("previous").isNotNull())
        .select("run_id", F.col("previous.run_id").alias("previous_run_id"))
        .withColumn("member", F.explode(F.array(*pair_keys)))
    )
    is_current = F.col("member") == F.col("run_id")
    paired_counts = (
        histogram.withColumnRenamed("run_id", "member")
        .join(pair_members, "member")
        .groupBy(*pair_keys, "value")
        .agg(
            sum_if(is_current, "weight").alias("own"),
            sum_if(~is_current, "weight").alias("other"),
        )
    )
    cumulative_counts = with_running_aggregates(
        paired_counts,
        pair_keys,
        "value",
        own_seen=cumulative_agg(F.sum, "own"),
        own_total=group_agg(F.sum, "own"),
        other_seen=cumulative_agg(F.sum, "other"),
        other_total=group_agg(F.sum, "other"),
    )
    cdf_diff = F.col("own_seen") / F.col("own_total") - F.col("other_seen") / F.col(
        "other_total"
    )
    return cumulative_counts.groupBy(*pair_keys).agg(
        value_at_percent(50, "own_seen", "own_total").alias("median_ms"),
        value_at_percent(50, "other_seen", "other_total").alias("previous_median_ms"),
        F.max(F.abs(cdf_diff)).alias("distance"),
    )


@job
def run_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's latency distribution with that of its predecessor."""
    return compare_with_previous(*_read_results_and_runs(spark, data_dir))


def upsert_sketches(results: DataFrame, folder: str) -> DataFrame:
    """Upsert per-run latency sketches into the table at ``folder`` and return the full table."""
    table = MergedTable(
        Location(results.sparkSession, folder),
        "run_id long, sketch binary",
        floor_div("run_id", IDS_PER_PARTITION),
    )
    sketches = results.groupBy("run_id").agg(
        F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("sketch")
    )
    table.merge(
        sketches,
        lambda existing, updates: existing.join(updates, "run_id", "left_anti").union(
            updates
        ),
    )
    return table.read()


def roll_up_sketches(sketches: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge sketches to estimate tail quantiles per engine and use case, per engine and overall."""
    grain = F.get(
        F.lit(["usecase", "engine", None, "all"]), F.grouping_id().cast("int")
    )
    merged = (
        sketches.join(runs, "run_id")
        .rollup(*_WORKLOAD_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100)).alias(
            percent_name(pct)
        )
        for pct in TAIL_PERCENTS
    )
    count = F.kll_sketch_get_n_bigint("sketch").alias("result_count")
    return merged.select("grain", *_WORKLOAD_COLUMNS, count, *quantiles).fillna(
        "", _WORKLOAD_COLUMNS
    )


@job
def tail_latency_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate tail latency at three grains from stored per-run KLL sketches."""
    results, runs = _read_results_and_runs(spark, data_dir)
    return roll_up_sketches(
        upsert_sketches(results, folder or new_temp_path(spark, "sketches")), runs
    )


def _filter_finished_with_results(runs: DataFrame, histogram: DataFrame) -> DataFrame:
    finished_runs = runs.filter(F.col("end_ts").isNotNull())
    return finished_runs.join(
        histogram.select("run_id").distinct(), "run_id", "left_semi"
    )


def _read_results_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_results(spark, data_dir), read_table(spark, data_dir, "bench_runs")
