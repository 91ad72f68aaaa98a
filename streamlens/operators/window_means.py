"""Sliding-window means. Each result also tracks its latest event, which is used to measure latency.

Events are reduced to *totals* (``price_sum``, ``event_count``, ``max_ts``, ``newest``): partial
aggregates that can be merged in any order. Batch and streaming queries share these definitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.aggregates import encode_ordered_pair, decode_pair_second
from streamlens.functions.numbers import floor_to, int_div
from streamlens.operators.fanout import replicate_with_index
from streamlens.operators.running import after, cumulative_agg, with_running_aggregates
from streamlens.operators.windows import SlidingWindows

# Exploding panes into windows is the cheapest plan up to this many windows per pane.
MAX_COPIES_PER_PANE = 16

_MERGE_AGGREGATES = {
    "price_sum": F.sum,
    "event_count": F.sum,
    "max_ts": F.max,
    "newest": F.max,
}


def with_initial_totals(
    events: DataFrame, price: str = "price", tie: str = "ingest_ts"
) -> DataFrame:
    """Initialize the partial aggregate columns for each event."""
    return events.withColumns(
        {
            "price_sum": F.col(price).cast("double"),
            "event_count": F.lit(1),
            "max_ts": F.col("ts"),
            "newest": encode_ordered_pair("ts", tie),
        }
    )


def merge_totals() -> list[Column]:
    """Return the aggregate expressions that merge totals within a group."""
    return [agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]


def mean_columns(tie: str = "ingest_ts") -> list[Column]:
    """Finalize totals as ``avg_price``, ``event_count``, ``max_ts`` and the latest event's ``tie``."""
    return [
        (F.col("price_sum") / F.col("event_count")).alias("avg_price"),
        F.col("event_count"),
        F.col("max_ts"),
        decode_pair_second("newest", "max_ts").alias(tie),
    ]


def compute_window_means(
    events: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str] = ("geo",),
    time_col: str = "ingest_ts",
    price: str = "price",
    tie: str = "ingest_ts",
) -> DataFrame:
    """Return ``window_start``, ``keys`` and :func:`mean_columns` for each non-empty group.

    Ties for the latest event are broken by the greatest ``tie`` value. If ``keys`` is empty, the
    result has one row per window.
    """
    panes = (
        with_initial_totals(events, price, tie)
        .groupBy(*keys, windows.pane(time_col).alias("pane"))
        .agg(*merge_totals())
    )
    return compute_means_from_panes(panes, windows, keys, tie)


def compute_means_from_panes(
    panes: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    tie: str = "ingest_ts",
) -> DataFrame:
    """Compute window means from totals pre-aggregated by ``pane`` and ``keys``."""
    if windows.overlap == 1:
        return panes.select(
            F.col("pane").alias("window_start"), *keys, *mean_columns(tie)
        )
    if windows.overlap <= MAX_COPIES_PER_PANE:
        partial_totals = windows.assign(panes, "pane")
    else:
        partial_totals = _compute_prefix_suffix_totals(panes, windows, keys)
    totals = partial_totals.groupBy("window_start", *keys).agg(*merge_totals())
    return totals.select("window_start", *keys, *mean_columns(tie))


def _compute_prefix_suffix_totals(
    panes: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Compute at most two partial aggregates per window, regardless of how many panes it spans.

    Time is split into blocks of one window length, so each window is a suffix of one block plus a
    prefix of the next. Forward and backward running totals within each block yield all of these.
    """
    length_ms = windows.length_ms
    pane = F.col("pane")
    block = F.col("block")
    asc_window = Window.partitionBy(*keys, block).orderBy(pane)
    desc_window = Window.partitionBy(*keys, block).orderBy(pane.desc())
    next_pane = F.coalesce(F.lead(pane).over(asc_window), block + length_ms)
    previous_pane = F.coalesce(F.lag(pane).over(asc_window), block)
    prefix = F.struct(
        windows.starts_between(pane - length_ms, next_pane - length_ms).alias("starts"),
        *(
            agg_fn(name).over(asc_window).alias(name)
            for name, agg_fn in _MERGE_AGGREGATES.items()
        ),
    )
    suffix = F.struct(
        windows.starts_between(previous_pane, pane).alias("starts"),
        *(
            agg_fn(name).over(desc_window).alias(name)
            for name, agg_fn in _MERGE_AGGREGATES.items()
        ),
    )
    return (
        panes.withColumn("block", floor_to(pane, length_ms))
        .select(*keys, F.array(prefix, suffix).alias("parts"))
        .select(*keys, F.inline("parts"))
        .withColumn("window_start", F.explode("starts"))
    )


def merge_means(
    means: DataFrame, group_cols: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Merge finalized means into one mean per group, weighted by ``event_count``.

    ``extra_aggs`` are additional aliased aggregates to compute for each group.
    """
    totals = means.withColumns(
        {
            "price_sum": F.col("avg_price") * F.col("event_count"),
            "newest": encode_ordered_pair("max_ts", "ingest_ts"),
        }
    )
    merged = totals.groupBy(*group_cols).agg(*extra_aggs, *merge_totals())
    return merged.select(*merged.columns[: -len(_MERGE_AGGREGATES)], *mean_columns())


def with_latency(results: DataFrame, emit_time: Column) -> DataFrame:
    """Add ``latency_ms``, the time from a result's latest event to ``emit_time``.

    Measuring from the latest event excludes the time older events waited for the window to close.
    """
    return results.withColumn("latency_ms", emit_time - F.col("max_ts"))


def fill_empty_windows(
    means: DataFrame,
    arrivals: DataFrame,
    slide_ms: int,
    final_end: int,
    estimated_rows: int,
) -> DataFrame:
    """Fill gaps so each geo has a row per slide, from its first window through ``final_end``.

    ``means`` has ``window_end, geo, avg_price, event_count, max_ts`` and is read twice.
    ``estimated_rows`` is the approximate output size. Empty windows get a null mean and a count
    of 0, and ``max_ts`` is a running maximum carried forward indefinitely. ``ingest_ts`` is joined
    from ``arrivals`` on ``window_end`` and defaults to 0.
    """
    window_end = F.col("window_end")
    num_slides = int_div(
        F.coalesce("next_end", F.lit(final_end + slide_ms)) - window_end, slide_ms
    )
    fill_ranges = with_running_aggregates(
        means,
        ["geo"],
        "window_end",
        newest_ever=cumulative_agg(F.max, "max_ts"),
        next_end=after(F.min, window_end),
    ).withColumn("slides", num_slides)
    has_events = F.col("slide") == 0
    filled = replicate_with_index(
        fill_ranges, "slides", "slide", estimated_rows
    ).select(
        (window_end + F.col("slide") * slide_ms).alias("window_end"),
        "geo",
        F.when(has_events, F.col("avg_price")).alias("avg_price"),
        F.when(has_events, F.col("event_count")).otherwise(0).alias("event_count"),
        F.col("newest_ever").alias("max_ts"),
    )
    return filled.join(arrivals, "window_end", "left").fillna({"ingest_ts": 0})
