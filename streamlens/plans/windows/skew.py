"""Key skew analysis, used to anticipate straggler tasks and large join state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.window_joins import composite_key
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sources.tables import read_complete_events, read_table

NUM_HOT_KEYS = 3
HEAVY_HITTER_SHARE = 0.0005

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def find_hot_keys(
    events: DataFrame,
    windows: SlidingWindows = STANDARD_WINDOWS,
    top_n: int = NUM_HOT_KEYS,
) -> DataFrame:
    """Return the ``top_n`` geos per window by event count, with their share of its events.

    Ties are broken by geo, in byte order.
    """
    pane_counts = (
        events.filter(F.col("geo").isNotNull())
        .groupBy("geo", windows.pane("ingest_ts").alias("pane"))
        .count()
    )
    geo_counts = (
        windows.assign(pane_counts, "pane")
        .groupBy("window_start", "geo")
        .agg(F.sum("count").alias("event_count"))
    )
    window_totals = geo_counts.groupBy("window_start").agg(
        F.count("*").alias("window_keys"), F.sum("event_count").alias("window_events")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all keys.
    rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("event_count"), "geo")
    )
    load_share = (F.col("event_count") / F.col("window_events")).alias("load_share")
    return (
        geo_counts.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(window_totals, "window_start")
        .select(
            "window_start", "place", "geo", "event_count", "window_keys", load_share
        )
    )


@job
def window_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three geos per sliding window and their share of its events."""
    return find_hot_keys(read_table(spark, data_dir, "ad_events"))


def estimate_distinct_join_keys(
    events: DataFrame, windows: SlidingWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Estimate distinct ``(geo, price)`` keys per window by merging per-pane HLL sketches."""
    pane_sketches = events.groupBy(windows.pane("ingest_ts").alias("pane")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("geo", "price"), SKETCH_BITS).alias("sketch"),
    )
    event_count = F.sum("events")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        windows.assign(pane_sketches, "pane")
        .groupBy("window_start")
        .agg(
            event_count.alias("event_count"),
            F.least(estimate, event_count).alias("join_keys"),
        )
    )


@job
def join_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate (geo, price) cardinality per sliding window, for sizing the incremental join."""
    return estimate_distinct_join_keys(read_complete_events(spark, data_dir))


def find_frequent_join_keys(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return exact counts for ``(geo, price)`` keys with at least ``min_share`` of all events."""
    key_counts = events.groupBy("geo", "price").agg(F.count("*").alias("event_count"))
    total_events = key_counts.agg(F.sum("event_count")).scalar()
    return key_counts.filter(F.col("event_count") / total_events >= min_share).select(
        "geo", "price", composite_key().alias("join_key"), "event_count"
    )


@job
def heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (geo, price) keys frequent enough to cause a join explosion."""
    return find_frequent_join_keys(read_complete_events(spark, data_dir))
