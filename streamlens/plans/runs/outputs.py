"""Data quality checks and rollups for run output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if
from streamlens.functions.clock import SECOND_MS
from streamlens.functions.numbers import floor_to
from streamlens.operators.lookup import join_lookup
from streamlens.operators.running import before, with_running_aggregates
from streamlens.operators.window_means import merge_means
from streamlens.sources.results import is_committed, read_results, extract_valid_results
from streamlens.sources.series import read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize


def audit_outputs(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, count files, uncommitted and malformed lines, and find the longest output gap.

    Duplicates within a single file can be legitimate. Copies beyond a result's maximum count in
    any one file are counted as ``rewritten`` after a restart.
    """
    file_stats = (
        lines.groupBy("run_id", "file_path")
        .count()
        .groupBy("run_id")
        .agg(
            F.count_if(is_committed()).alias("file_count"),
            sum_if(~is_committed(), "count").alias("temporary_lines"),
            sum_if(is_committed(), "count").alias("committed_lines"),
        )
    )
    emit_counts = materialize(
        extract_valid_results(lines)
        .groupBy("run_id", "emit_ts", "line", "file_path")
        .count()
        .groupBy("run_id", "emit_ts", "line")
        .agg(F.sum("count").alias("copies"), F.max("count").alias("most_in_a_file"))
        .groupBy("run_id", "emit_ts")
        .agg(
            F.sum("copies").alias("results"), F.sum("most_in_a_file").alias("originals")
        )
    )
    gap_ms = F.coalesce(
        F.col("emit_ts") - F.col("previous"), F.when(F.col("results") > 1, 0)
    )
    result_stats = (
        with_running_aggregates(
            emit_counts, ["run_id"], "emit_ts", previous=before(F.max, "emit_ts")
        )
        .groupBy("run_id")
        .agg(
            F.sum("results").alias("result_count"),
            F.sum(F.col("results") - F.col("originals")).alias("rewritten"),
            F.max(gap_ms).alias("longest_silence_ms"),
        )
    )
    bad_lines = (F.col("committed_lines") - F.col("result_count")).alias("bad_lines")
    count_cols = ["file_count", "temporary_lines", "result_count"]
    return (
        runs.select("run_id")
        .join(file_stats.join(result_stats, "run_id", "left"), "run_id", "full")
        .fillna(0, [*count_cols, "committed_lines", "rewritten"])
        .select("run_id", *count_cols, bad_lines, "rewritten", "longest_silence_ms")
    )


@job
def result_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each run's output."""
    return audit_outputs(
        read_table(spark, data_dir, "result_lines"),
        read_table(spark, data_dir, "bench_runs"),
    )


def find_uncovered_slides(
    samples: DataFrame, results: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each run's slide intervals that contain sent events but no result's ``ingest_ts``.

    Only slides with a sample are generated, so cost scales with the sample count even for long or
    open-ended runs. ``DummyConsumer`` runs write no output by design and are excluded.
    """
    sliding_runs = runs.filter(
        (F.col("slide_ms") >= 1) & (F.col("usecase") != "DummyConsumer")
    )
    settings = sliding_runs.select("run_id", "engine", "slide_ms", "start_ts", "end_ts")
    start = F.col("slide_start")
    end = F.col("slide_start") + F.col("slide_ms")
    active_slides = (
        join_lookup(
            samples.filter(F.col("metric") == "sent"),
            settings,
            "run_id",
            spread_by="epoch_sec",
        )
        .withColumn("slide_start", floor_to(F.col("epoch_sec") * SECOND_MS, "slide_ms"))
        .filter((start >= F.col("start_ts")) & (end <= F.coalesce("end_ts", end)))
        .groupBy("run_id", "engine", "slide_start", end.alias("slide_end"))
        .agg(F.sum("amount").alias("sent_count"))
        .filter(F.col("sent_count") > 0)
    )
    covered_slides = (
        join_lookup(
            results.select("run_id", "ingest_ts"),
            settings,
            "run_id",
            spread_by="ingest_ts",
        )
        .select("run_id", floor_to("ingest_ts", "slide_ms").alias("slide_start"))
        .distinct()
    )
    return active_slides.join(
        covered_slides, ["run_id", "slide_start"], "left_anti"
    ).select(*active_slides.columns)


@job
def missed_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's slides in which events were sent but the engine wrote no result."""
    runs = read_table(spark, data_dir, "bench_runs")
    return find_uncovered_slides(
        read_samples(spark, data_dir), read_results(spark, data_dir), runs
    )


def roll_up_means(results: DataFrame) -> DataFrame:
    """Return count-weighted means per run and geo (grain ``geo``) and per run (grain ``run``)."""
    means = results.filter(F.col("avg_price").isNotNull() & (F.col("event_count") > 0))
    grains = F.stack(F.lit(2), F.lit("geo"), "geo", F.lit("run"), F.lit("")).alias(
        "grain", "geo"
    )
    stacked = means.select(
        "run_id", grains, "avg_price", "event_count", "max_ts", "ingest_ts"
    )
    group_cols = ["run_id", "grain", "geo"]
    merged = merge_means(stacked, group_cols, F.count("*").alias("window_results"))
    return merged.select(
        *group_cols, "window_results", "event_count", "avg_price", "max_ts", "ingest_ts"
    )


@job
def merge_partial_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored window means to one mean per run and geo, and one per run."""
    return roll_up_means(read_results(spark, data_dir))
