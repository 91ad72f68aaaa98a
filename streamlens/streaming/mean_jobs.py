"""Sliding-window mean prices over streams: per key, global, and with empty windows filled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import floor_to
from streamlens.operators.window_means import (
    fill_empty_windows,
    compute_means_from_panes,
    merge_means,
    merge_totals,
    with_latency,
    with_initial_totals,
)
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sinks.tables import BatchTable, create_local_df
from streamlens.sinks.text import (
    TextSink,
    create_batch_sink,
    create_interval_sink,
    create_hourly_rolling_sink,
    create_size_rolling_sink,
)
from streamlens.sources.binary import decode_records
from streamlens.sources.results import MEAN_CSV, MEAN_TUPLE
from streamlens.sources.tables import complete
from streamlens.streaming.closed_windows import (
    publish_windows,
    create_timed_run,
    create_wire_event_stream,
)
from streamlens.streaming.runs import END_OF_TIME, TimedRun, get_max_timestamp

BATCH_MS = 2000

# Placeholder geo in the text output of global means.
ALL_GEOS = "*"

_INCREMENTAL_SCHEMA = """
    window_end long, geo string, avg_price double, event_count long, max_ts long, ingest_ts long,
    latency_ms long"""


@job
def keyed_window_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sliding mean price per geo with result latency, from wire lines to per-batch text folders."""
    return run_keyed_means(*create_wire_event_stream(spark, data_dir, **options))


@job
def keyed_batch_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Mean price per geo over two-second tumbling windows of ingestion time."""
    run, events = create_wire_event_stream(spark, data_dir, **options)
    windows = SlidingWindows.tumbling(BATCH_MS)
    means = run_keyed_means(run, events, windows, create_interval_sink(MEAN_TUPLE))
    return means.withColumnRenamed("window_start", "batch_start").drop("window_end")


@job
def global_window_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sliding mean price over all geos with result latency, from wire lines to rolling files."""
    return run_global_means(*create_wire_event_stream(spark, data_dir, **options))


@job
def incremental_window_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sliding mean of every known geo, including idle ones, from wire lines to rolling files."""
    return run_incremental_means(*create_wire_event_stream(spark, data_dir, **options))


@job
def binary_window_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Keyed sliding mean over captures of the binary wire format."""

    def decode(captures: DataFrame) -> DataFrame:
        records = decode_records(captures).filter(F.col("ts").isNotNull())
        return _select_mean_inputs(records.withColumnRenamed("geo_index", "geo"))

    run = create_timed_run(
        spark, data_dir, "binary_captures", project=decode, **options
    )
    means = run_keyed_means(run, run.rows)
    return means.withColumnRenamed("geo", "geo_index").drop("window_end")


@job
def window_rollup_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Keyed and global sliding means from one stream of typed events; returns the global means."""

    def select_complete_events(events: DataFrame) -> DataFrame:
        return _select_mean_inputs(complete(events))

    run = create_timed_run(
        spark, data_dir, "ad_events", project=select_complete_events, **options
    )
    return run_rollup(run, run.rows)


def run_keyed_means(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    sink: TextSink = create_batch_sink(MEAN_TUPLE),
) -> DataFrame:
    """Publish mean, count, latest event time and latency for each window and geo with events."""

    def finalize(batch: DataFrame, _: int) -> DataFrame:
        return _with_emit_latency(run, batch)

    return _publish_means(run, events, windows, ["geo"], finalize, sink)


def run_global_means(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    sink: TextSink = create_hourly_rolling_sink(MEAN_TUPLE),
) -> DataFrame:
    """Publish mean, count, latest event time and latency for each window across all geos.

    Each task pre-aggregates its own partition.
    """

    def finalize(batch: DataFrame, _: int) -> DataFrame:
        return _with_emit_latency(run, batch.withColumn("geo", F.lit(ALL_GEOS)))

    return _publish_means(run, events, windows, [], finalize, sink).drop("geo")


def run_incremental_means(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    sink: TextSink = create_size_rolling_sink(MEAN_CSV),
) -> DataFrame:
    """Publish a row for every geo seen so far at every slide; see :func:`fill_empty_windows`.

    Each micro-batch compacts the previous one's means to one row per known geo, timestamped at the
    last published window end, and continues from there.
    """
    run.fix_settings(windows, "incremental")
    slide_ms = windows.slide_ms
    window_end = F.col("window_end")

    def fill_gaps(
        panes: DataFrame, is_newly_closed: Column, batch_id: int
    ) -> DataFrame:
        closed_means = _compute_closed_window_means(
            panes, windows, ["geo"], is_newly_closed
        ).drop("window_start", "ingest_ts")
        prev_means = run.carried_into(batch_id, like=closed_means, name="means")
        prev_end = (
            get_max_timestamp(prev_means, "window_end") if batch_id else -END_OF_TIME
        )
        known_geos = prev_means.groupBy("geo").agg(F.max("max_ts").alias("max_ts"))
        seed_rows = known_geos.withColumn("window_end", F.lit(prev_end))
        combined = closed_means.unionByName(seed_rows, allowMissingColumns=True)
        means = run.carry_over(combined, batch_id, "means")
        stats_exprs = (
            F.min(window_end),
            F.max(window_end),
            F.approx_count_distinct("geo", rsd=0.2),
        )
        min_end, max_end, n_geos = means.agg(*stats_exprs).first()
        if max_end in (None, prev_end):
            return create_local_df(run.spark, [], _INCREMENTAL_SCHEMA)

        # A pane falls in the last slide of the first window that contains it.
        first_end = (
            floor_to(F.col("pane") - windows.length_ms, slide_ms)
            + slide_ms
            + windows.length_ms
        )
        arrivals = panes.groupBy(first_end.alias("window_end")).agg(
            F.max("last_arrival").alias("ingest_ts")
        )
        estimated_rows = n_geos * ((max_end - min_end) // slide_ms + 1)
        filled = fill_empty_windows(means, arrivals, slide_ms, max_end, estimated_rows)
        return _with_emit_latency(run, filled.filter(window_end > prev_end))

    partials = with_initial_totals(_select_mean_inputs(events)).withColumn(
        "last_arrival", F.col("ingest_ts")
    )
    agg_exprs = [*merge_totals(), F.max("last_arrival").alias("last_arrival")]
    return publish_windows(run, partials, windows, ["geo"], agg_exprs, fill_gaps, sink)


def run_rollup(
    run: TimedRun, events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Write keyed means to the ``keyed`` table and their per-window rollup to ``results``.

    A window closes for all geos in the same micro-batch, and its rollup is computed from the stored
    keyed rows, so the two tables are always consistent.
    """
    keyed_table = BatchTable(run.folder / "keyed")

    def roll_up(batch: DataFrame, batch_id: int) -> DataFrame:
        return merge_means(
            keyed_table.append(batch, batch_id),
            ["window_start"],
            F.count("*").alias("geo_count"),
            F.min("avg_price").alias("min_geo_avg"),
            F.max("avg_price").alias("max_geo_avg"),
        ).select(
            "window_start",
            "geo_count",
            "event_count",
            "avg_price",
            "min_geo_avg",
            "max_geo_avg",
            "max_ts",
        )

    return _publish_means(run, events, windows, ["geo"], roll_up)


def _select_mean_inputs(events: DataFrame) -> DataFrame:
    return events.select("geo", "price", "ts", "ingest_ts")


def _publish_means(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    finalize: Callable[[DataFrame, int], DataFrame],
    sink: TextSink | None = None,
) -> DataFrame:
    def finalize_windows(
        panes: DataFrame, is_newly_closed: Column, batch_id: int
    ) -> DataFrame:
        return finalize(
            _compute_closed_window_means(panes, windows, keys, is_newly_closed),
            batch_id,
        )

    run.fix_settings(windows, *keys)
    partials = with_initial_totals(_select_mean_inputs(events))
    return publish_windows(
        run, partials, windows, keys, merge_totals(), finalize_windows, sink
    )


def _compute_closed_window_means(
    panes: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    is_newly_closed: Column,
) -> DataFrame:
    means = compute_means_from_panes(panes, windows, keys).filter(is_newly_closed)
    return means.select(
        "window_start", windows.end().alias("window_end"), *means.columns[1:]
    )


def _with_emit_latency(run: TimedRun, results: DataFrame) -> DataFrame:
    return with_latency(results, run.emit_time(F.col("window_end")))
