"""Joins of two event streams within sliding windows.

Spark's stream-stream join would keep every event in keyed state, process a hot key in one task,
and build all pairs before sampling them. Here events are buffered as *cells*: counts per side, key
and millisecond, whose number is bounded regardless of the event rate. Each micro-batch counts the
pairs of newly closed windows and carries the cells of open windows forward as state.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.fanout import repeat_rows
from streamlens.operators.window_joins import (
    PairSampling,
    assign_cells_to_groups,
    count_pairs,
    compact_cells,
    with_side,
)
from streamlens.operators.window_means import with_latency
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sinks.text import (
    TextSink,
    create_batch_sink,
    create_hourly_rolling_sink,
    create_size_rolling_sink,
)
from streamlens.sources.results import PAIR_CSV, PAIR_TUPLE
from streamlens.sources.tables import read_table
from streamlens.streaming.closed_windows import (
    publish_windows,
    create_wire_event_stream,
)
from streamlens.streaming.runs import TimedRun


@job
def windowed_join_job(
    spark: SparkSession, data_dir: str, factor: int = PairSampling.factor, **options
) -> DataFrame:
    """Join on geo, sample the pairs by event time, and write latencies to per-batch folders."""
    sampling = PairSampling(factor, "max_ts")
    return run_windowed_join(
        *_create_join_stream(spark, data_dir, **options), thinning=sampling
    )


@job
def windowed_join_rolling_job(
    spark: SparkSession, data_dir: str, factor: int = PairSampling.factor, **options
) -> DataFrame:
    """Join on geo, sample the pairs by ingestion time, and write latencies to rolling files."""
    sampling = PairSampling(factor, "ingest_ts")
    run, events = _create_join_stream(spark, data_dir, **options)
    return run_windowed_join(
        run, events, thinning=sampling, sink=create_hourly_rolling_sink(PAIR_TUPLE)
    )


@job
def incremental_join_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Join on geo and price, emit each pair at most once, and write latencies to rolling files."""
    return run_incremental_join(*_create_join_stream(spark, data_dir, **options))


def run_windowed_join(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    thinning: PairSampling = PairSampling(),
    sink: TextSink = create_batch_sink(PAIR_TUPLE),
) -> DataFrame:
    """Join on geo and publish each sampled pair once per window that contains both of its events.

    ``events`` contains both streams, distinguished by ``is_left``.
    """
    run.fix_settings(windows, thinning)
    join_keys = ["window_start", "geo"]
    is_sampled = F.col("kept_arrival").isNotNull()

    def join_cells(cells: DataFrame, is_newly_closed: Column) -> DataFrame:
        closed_cells = windows.assign(cells.filter(is_sampled), "pane").filter(
            is_newly_closed
        )
        ts_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        groups = run.stage(closed_cells.groupBy(*join_keys).agg(*ts_bounds), "groups")
        pair_counts = count_pairs(
            compact_cells(cells, groups, windows), join_keys
        ).filter(is_sampled)
        pairs = repeat_rows(run.stage(pair_counts, "pairs"), "pairs")
        results = pairs.select(
            *join_keys, "max_ts", F.col("kept_arrival").alias("ingest_ts")
        )
        return with_latency(results, run.emit_time(windows.end()))

    sampled_ingest_ts = F.when(thinning.keeps_event(), F.col("ingest_ts")).alias(
        "kept_arrival"
    )
    join_inputs = events.select("geo", "is_left", "ts", sampled_ingest_ts, "ingest_ts")
    return _publish_pairs(run, join_inputs, windows, join_cells, sink)


def run_incremental_join(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    sink: TextSink = create_size_rolling_sink(PAIR_CSV),
) -> DataFrame:
    """Join on geo and price, and publish each pair at most once.

    A window's left events are joined only with the right events in its last slide.
    """
    run.fix_settings(windows, "incremental")
    join_keys = ["window_start", "geo", "price"]
    is_left = F.col("is_left")

    def join_cells(cells: DataFrame, is_newly_closed: Column) -> DataFrame:
        in_last_slide = F.col("pane") >= windows.end() - windows.slide_ms
        right = windows.assign(cells.filter(~is_left), "pane").filter(
            is_newly_closed & in_last_slide
        )
        groups = right.select(*join_keys).distinct()
        left = run.stage(
            assign_cells_to_groups(cells.filter(is_left), groups, windows), "lefts"
        )
        pair_counts = count_pairs(
            left.unionByName(right.join(left, join_keys, "left_semi")), join_keys
        )
        pairs = repeat_rows(run.stage(pair_counts, "pairs"), "pairs")
        results = pairs.select(
            windows.end().alias("window_end"), "geo", "price", "max_ts"
        )
        return with_latency(results, run.emit_time(F.col("window_end")))

    join_inputs = events.select("geo", "price", "is_left", "ts", "ingest_ts")
    return _publish_pairs(run, join_inputs, windows, join_cells, sink)


def _publish_pairs(
    run: TimedRun,
    events: DataFrame,
    windows: SlidingWindows,
    join_cells: Callable[[DataFrame, Column], DataFrame],
    sink: TextSink,
) -> DataFrame:
    """Count identical ``events`` per pane, and publish the result of ``join_cells`` on these cells.

    ``join_cells`` also receives a predicate on ``window_start`` that selects newly closed windows.
    """

    def finalize(cells: DataFrame, is_newly_closed: Column, _: int) -> DataFrame:
        return join_cells(cells, is_newly_closed)

    group_keys = events.drop("ingest_ts").columns
    event_count = F.sum("events").alias("events")
    partials = events.withColumn("events", F.lit(1))
    return publish_windows(
        run, partials, windows, group_keys, [event_count], finalize, sink
    )


def _create_join_stream(
    spark: SparkSession, data_dir: str, **options
) -> tuple[TimedRun, DataFrame]:
    run, events = create_wire_event_stream(spark, data_dir, **options)
    return run, with_side(events, read_table(spark, data_dir, "endpoints"))
