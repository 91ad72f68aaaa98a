"""Sliding-window means over stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if
from streamlens.functions.clock import hour_of, replay_emit_time
from streamlens.functions.numbers import is_finite
from streamlens.operators.window_means import compute_window_means, with_latency
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sinks.tables import MergedTable
from streamlens.sources.tables import read_complete_events, read_user_events
from streamlens.storage import Location, new_temp_path

BACKFILL_WINDOWS = SlidingWindows(length_ms=8000, slide_ms=4000)
LONG_WINDOWS = SlidingWindows(length_ms=300_000, slide_ms=2000)
USER_WINDOWS = SlidingWindows(length_ms=8 * 3_600_000, slide_ms=4 * 3_600_000)

_BACKFILL_SCHEMA = """
    window_start long, window_end long, geo string, avg_price double, event_count long,
    max_ts long, ingest_ts long, latency_ms long, engine_ms long"""


def compute_replay_means(
    events: DataFrame, windows: SlidingWindows, keys: list[str]
) -> DataFrame:
    """Compute the means a replay would emit, plus ``engine_ms``, the latency after ingestion."""
    emit_time = replay_emit_time(windows.end())
    means = with_latency(compute_window_means(events, windows, keys), emit_time)
    return means.select(
        "window_start",
        windows.end().alias("window_end"),
        *means.columns[1:],
        (emit_time - F.col("ingest_ts")).alias("engine_ms"),
    )


def backfill(
    events: DataFrame,
    folder: str,
    time_range: tuple[int, int] | None = None,
    windows: SlidingWindows = BACKFILL_WINDOWS,
) -> DataFrame:
    """Recompute the keyed means for windows starting in ``[time_range[0], time_range[1])``.

    Overwrites that range in the table at ``folder`` and returns the table's rows. If no range is
    given, all windows are recomputed.
    """
    location = Location(events.sparkSession, folder)
    table = MergedTable(location, _BACKFILL_SCHEMA, hour_of("window_start"))
    in_range = F.lit(True)
    if time_range:
        in_range = F.col("window_start").between(time_range[0], time_range[1] - 1)
        events = events.filter(
            F.col("ingest_ts").between(time_range[0], time_range[1] + windows.length_ms)
        )
    updates = compute_replay_means(events, windows, ["geo"]).filter(in_range)
    table.merge(updates, DataFrame.unionByName, outdated=in_range)
    return table.read()


@job
def keyed_window_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recompute the keyed sliding means from stored events into a result table."""
    return backfill(
        read_complete_events(spark, data_dir),
        folder or new_temp_path(spark, "backfill"),
    )


@job
def keyed_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard sliding mean per geo over stored events, with replay latency."""
    return compute_replay_means(
        read_complete_events(spark, data_dir), STANDARD_WINDOWS, ["geo"]
    )


@job
def global_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard sliding mean across all geos over stored events."""
    return compute_replay_means(
        read_complete_events(spark, data_dir), STANDARD_WINDOWS, []
    )


@job
def long_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed mean over five-minute windows that slide every two seconds."""
    return compute_window_means(read_complete_events(spark, data_dir), LONG_WINDOWS)


@job
def user_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding mean of business events per user, a sparse, high-cardinality key."""
    events = read_user_events(spark, data_dir).filter(is_finite("value"))
    means = compute_window_means(
        events, USER_WINDOWS, ["user_id"], "ts", price="value", tie="event_id"
    )
    return means.withColumnsRenamed(
        {"avg_price": "avg_value", "event_id": "last_event_id"}
    )


def compare_ingest_and_event_time(
    events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the count and mean per window and geo, by ingestion time and by event time.

    ``both_count`` is the number of events that fall in the window by both timestamps.
    """
    panes = events.groupBy(
        "geo",
        windows.pane("ingest_ts").alias("arrival"),
        windows.pane("ts").alias("creation"),
    ).agg(F.count("*").alias("events"), F.sum("price").alias("price_sum"))
    window_starts = F.array_union(windows.starts("arrival"), windows.starts("creation"))

    agg_exprs = []
    for time_col in ("arrival", "creation"):
        count = sum_if(windows.holds(time_col), "events")
        mean = F.try_divide(sum_if(windows.holds(time_col), "price_sum"), count)
        agg_exprs += [count.alias(f"{time_col}_count"), mean.alias(f"{time_col}_avg")]
    both_count = sum_if(windows.holds("arrival") & windows.holds("creation"), "events")
    return (
        panes.withColumn("window_start", F.explode(window_starts))
        .groupBy("window_start", "geo")
        .agg(*agg_exprs, both_count.alias("both_count"))
    )


@job
def window_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ingestion-time and event-time windows to measure how queueing distorts results."""
    return compare_ingest_and_event_time(read_complete_events(spark, data_dir))
