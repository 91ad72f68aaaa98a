"""Streaming jobs that compute configurable quantiles of latencies and delivery delays."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.quantiles import (
    STANDARD_QUANTILES,
    TAIL_QUANTILES,
    as_percents,
    estimate_quantiles,
    compute_exact_summary,
    percent_name,
    unpivot_quantiles,
)
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sinks.tables import CompactedTable
from streamlens.sources.latencies import latencies_of
from streamlens.streaming.closed_windows import (
    publish,
    publish_windows,
    create_timed_run,
)
from streamlens.streaming.runs import Run, TimedRun

SPAN_MS = 2000
RANK_ERROR = 0.001

_RUNNING_SCHEMA = """
    run_id long, quantile double, value_count long, last_ingest_ts long, latency_ms long"""


@job
def latency_feed_quantiles(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    quantiles: Sequence[float] = STANDARD_QUANTILES,
    **options,
) -> DataFrame:
    """Estimate quantiles of each run's latency feed over two-second tumbling windows."""
    parse = partial(latencies_of, strict=strict)
    run = create_timed_run(spark, data_dir, "latency_lines", project=parse, **options)
    return run_feed_quantiles(run, run.rows, quantiles)


@job
def sliding_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = STANDARD_QUANTILES,
    **options,
) -> DataFrame:
    """Compute quantiles of the delay from event time to ingestion time per sliding window."""

    def select_timestamps(events: DataFrame) -> DataFrame:
        return events.select("ts", "ingest_ts")

    run = create_timed_run(
        spark, data_dir, "ad_events", project=select_timestamps, **options
    )
    return run_delay_quantiles(run, quantiles=quantiles)


@job
def running_quantiles_stream(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = TAIL_QUANTILES,
    **options,
) -> DataFrame:
    """Maintain cumulative latency quantiles for each run as new records arrive."""
    run = Run.of_table(spark, data_dir, "latency_lines", **options)
    return run_running_quantiles(run, latencies_of(run.rows), quantiles)


def run_feed_quantiles(
    run: TimedRun,
    latencies: DataFrame,
    quantiles: Sequence[float] = STANDARD_QUANTILES,
    window_ms: int = SPAN_MS,
) -> DataFrame:
    """Publish approximate ``latency_ms`` quantiles per ``run_id`` and tumbling window.

    The state for each group is a single quantile sketch.
    """
    percents = as_percents(quantiles)
    windows = SlidingWindows.tumbling(window_ms)
    run.fix_settings(windows, percents)
    estimates = estimate_quantiles("latency_ms", RANK_ERROR, percents)
    windowed_df = (
        run.watermarked(latencies)
        .groupBy("run_id", windows.over("arrival"))
        .agg(F.count("*").alias("value_count"), *estimates)
    )
    span_start = F.unix_millis("window.start").alias("span_start")
    return publish(
        run, windowed_df.select("run_id", span_start, *windowed_df.columns[2:])
    )


def run_delay_quantiles(
    run: TimedRun,
    windows: SlidingWindows = STANDARD_WINDOWS,
    quantiles: Sequence[float] = STANDARD_QUANTILES,
) -> DataFrame:
    """Publish exact quantiles of ``ingest_ts - ts`` per window by merging per-pane histograms."""
    percents = as_percents(quantiles)
    total_weight = F.sum("weight").alias("weight")
    run.fix_settings(windows, percents)
    delay = (F.col("ingest_ts") - F.col("ts")).alias("value")
    delays = run.rows.dropna(subset="ts").select(
        "ingest_ts", delay, F.lit(1).alias("weight")
    )

    def summarize_windows(panes: DataFrame, is_closed: Column, _: int) -> DataFrame:
        closed_df = windows.assign(panes, "pane").filter(is_closed)
        histogram = closed_df.groupBy("window_start", "value").agg(total_weight)
        return compute_exact_summary(histogram, ["window_start"], percents).select(
            "window_start",
            F.col("value_count").alias("event_count"),
            *map(percent_name, percents),
        )

    return publish_windows(
        run, delays, windows, ["value"], [total_weight], summarize_windows
    )


def run_running_quantiles(
    run: Run, latencies: DataFrame, quantiles: Sequence[float] = TAIL_QUANTILES
) -> DataFrame:
    """Maintain exact quantiles per ``run_id`` in ``table`` and return them.

    The ``histogram`` table stores a count per run and distinct latency, so input is read only once.
    Each micro-batch recomputes quantiles only for the runs that appear in it.
    """
    percents = as_percents(quantiles)
    run.fix_settings(percents)
    last_ingest_ts = F.max("last_ingest_ts").alias("last_ingest_ts")

    def merge_counts(df: DataFrame) -> DataFrame:
        counts = df.groupBy("run_id", "value").agg(
            F.sum("weight").alias("weight"), last_ingest_ts
        )
        return counts.sortWithinPartitions("run_id")

    def get_latest_quantiles(df: DataFrame) -> DataFrame:
        state = F.max(F.struct("value_count", "last_ingest_ts", "latency_ms")).alias(
            "state"
        )
        return (
            df.groupBy("run_id", "quantile")
            .agg(state)
            .select("run_id", "quantile", "state.*")
        )

    values = latencies.select(
        "run_id",
        F.col("latency_ms").alias("value"),
        F.lit(1).alias("weight"),
        F.col("ingest_ts").alias("last_ingest_ts"),
    )
    histogram = CompactedTable(
        run.folder / "histogram", merge_counts(values).schema, merge_counts
    )
    table = CompactedTable(run.folder / "table", _RUNNING_SCHEMA, get_latest_quantiles)

    def update_quantiles(batch_df: DataFrame, batch_id: int) -> None:
        counts = run.stage(merge_counts(batch_df))
        histogram.add(counts, batch_id)
        in_range = F.col("run_id").between(
            *counts.agg(F.min("run_id"), F.max("run_id")).first()
        )
        batch_run_ids = counts.select("run_id").distinct()
        affected_df = (
            histogram.read().filter(in_range).join(batch_run_ids, "run_id", "left_semi")
        )
        summary = compute_exact_summary(
            affected_df, ["run_id"], percents, last_ingest_ts
        )
        updates = summary.select(
            "run_id", "value_count", "last_ingest_ts", unpivot_quantiles(percents)
        )
        table.add(updates, batch_id)

    run.consume(values, update_quantiles)
    return table.read()
