"""Windowed joins over stored events, and exact join statistics computed without building pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if, weighted_mean
from streamlens.functions.clock import replay_emit_time
from streamlens.operators.fanout import tiled_join
from streamlens.operators.quantiles import compute_exact_summary
from streamlens.operators.window_joins import TIMESTAMP_COLUMNS, count_pairs, with_side
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.plans.windows.means import USER_WINDOWS
from streamlens.sources.tables import read_complete_events, read_table, read_user_events
from streamlens.storage import materialize

SAMPLING_FACTORS = (1, 10, 100, 1000)


def join_in_windows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    time_col: str,
) -> DataFrame:
    """Join rows on ``keys`` within each sliding window.

    Returns ``window_start``, ``keys`` and the structs ``left``, ``right`` and ``later``. A pair
    appears once per window that contains both rows; being less than a window length apart is not
    sufficient. On equal timestamps, ``later`` is the left row.
    """

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*df.drop(*keys).columns).alias(name)
        return windows.assign(df, time_col).select("window_start", *keys, row)

    pairs = tiled_join(
        prepare_side(left, "left"),
        prepare_side(right, "right"),
        ["window_start", *keys],
    )
    left_row = F.col("left")
    right_row = F.col("right")
    return pairs.withColumn(
        "later",
        F.when(left_row[time_col] >= right_row[time_col], left_row).otherwise(
            right_row
        ),
    )


@job
def windowed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's views and purchases that share a sliding window, without sampling."""
    events = read_user_events(spark, data_dir)
    views, purchases = (
        events.filter(F.col("event_type") == event_type).select(
            "user_id", "event_id", "ts"
        )
        for event_type in ("view", "purchase")
    )
    return join_in_windows(views, purchases, ["user_id"], USER_WINDOWS, "ts").select(
        "window_start",
        "user_id",
        F.col("left.event_id").alias("view_id"),
        F.col("right.event_id").alias("purchase_id"),
        F.col("later.ts").alias("max_ts"),
        F.col("later.event_id").alias("latest_id"),
    )


def compute_join_sizes(
    events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Count each side's total and matched events, and the joined pairs, per window."""
    left_count = F.col("lefts")
    right_count = F.col("rights")
    panes = events.groupBy("geo", windows.pane("ingest_ts").alias("pane")).agg(
        F.count_if("is_left").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
    )
    pair_count = F.sum(left_count * right_count)
    return (
        windows.assign(panes, "pane")
        .groupBy("window_start", "geo")
        .agg(F.sum(left_count).alias("lefts"), F.sum(right_count).alias("rights"))
        .groupBy("window_start")
        .agg(
            F.sum(left_count).alias("left_events"),
            F.sum(right_count).alias("right_events"),
            sum_if(right_count > 0, left_count).alias("left_matched"),
            sum_if(left_count > 0, right_count).alias("right_matched"),
            pair_count.alias("pair_count"),
            F.try_divide(
                pair_count, F.sum(left_count).cast("double") * F.sum(right_count)
            ).alias("selectivity"),
        )
    )


@job
def join_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and selectivity of the full windowed join for each window."""
    return compute_join_sizes(_read_events_with_side(spark, data_dir))


def summarize_pair_latencies(
    events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute exact latency statistics over all pairs in each window, using replay emit times."""
    histogram = (
        _count_pairs(events, windows)
        .groupBy("window_start", _replay_latency(windows).alias("value"))
        .agg(F.sum("pairs").alias("weight"))
    )
    summary = compute_exact_summary(materialize(histogram), ["window_start"], (50, 95))
    return summary.withColumnRenamed("value_count", "pair_count")


@job
def join_full_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact latency statistics over all pairs of the windowed join, without sampling."""
    return summarize_pair_latencies(_read_events_with_side(spark, data_dir))


def compare_sampling_factors(
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    factors: Sequence[int] = SAMPLING_FACTORS,
) -> DataFrame:
    """Compute the count and mean latency of sampled pairs for each timestamp column and factor."""
    ingest_sample_flags = [
        (F.col("ingest_ts") % f == 0).alias(f"ingest_ts_{f}") for f in factors
    ]
    pair_counts = _count_pairs(events, windows, ingest_sample_flags).withColumns(
        {f"max_ts_{f}": F.col("max_ts") % f == 0 for f in factors}
    )

    def summarize_sample(time_col: str, factor: int) -> Column:
        is_sampled = F.col(f"{time_col}_{factor}")
        return F.struct(
            F.lit(time_col).alias("clock"),
            F.lit(factor).alias("factor"),
            sum_if(is_sampled, "pairs").alias("pair_count"),
            weighted_mean(
                _replay_latency(windows), F.when(is_sampled, F.col("pairs"))
            ).alias("mean_ms"),
        )

    summaries = F.array(
        *(
            summarize_sample(time_col, factor)
            for time_col in TIMESTAMP_COLUMNS
            for factor in factors
        )
    )
    return pair_counts.agg(summaries.alias("effects")).select(F.inline("effects"))


@job
def join_sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how modulo sampling on a timestamp changes the join's size and mean latency."""
    return compare_sampling_factors(_read_events_with_side(spark, data_dir))


def _count_pairs(
    events: DataFrame, windows: SlidingWindows, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Count pairs by window, geo, ``max_ts`` and the ``extra_keys`` of the later event."""
    pane = windows.pane("ingest_ts").alias("pane")
    event_counts = events.groupBy("geo", "is_left", "ts", pane, *extra_keys).agg(
        F.count("*").alias("events")
    )
    return count_pairs(
        windows.assign(event_counts, "pane").drop("pane"), ["window_start", "geo"]
    )


def _replay_latency(windows: SlidingWindows) -> Column:
    return replay_emit_time(windows.end()) - F.col("max_ts")


def _read_events_with_side(spark: SparkSession, data_dir: str) -> DataFrame:
    endpoints = read_table(spark, data_dir, "endpoints")
    return with_side(read_complete_events(spark, data_dir), endpoints)
