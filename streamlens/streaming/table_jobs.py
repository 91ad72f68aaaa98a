"""Streaming jobs that incrementally maintain a stored table and accept arbitrarily late rows.

A watermark could never evict these jobs' state, so they do not use Spark's state store. Each
micro-batch is aggregated independently and appended, so cost scales with batch size, not table size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import encode_ordered_pair, decode_pair_second
from streamlens.functions.numbers import finite_or_null
from streamlens.operators.traffic import to_queue_deltas, sum_queue_deltas
from streamlens.operators.windows import STANDARD_WINDOWS, SlidingWindows
from streamlens.sinks.tables import CompactedTable
from streamlens.sources.results import extract_valid_results
from streamlens.sources.tables import complete
from streamlens.streaming.runs import Run

ALLOWED_LATENESS_MS = 10_000


@job
def throughput_per_second(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the events each endpoint created and delivered per second."""
    return run_throughput(Run.of_table(spark, data_dir, "ad_events", **options))


@job
def event_time_window_stream(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the mean price and late event count per geo and event-time sliding window."""
    return run_event_time_means(Run.of_table(spark, data_dir, "ad_events", **options))


@job
def latest_event_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the latest event for each endpoint and geo."""
    return run_latest_events(Run.of_table(spark, data_dir, "ad_events", **options))


@job
def resend_dedup_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Remove duplicate events caused by replays and reconnects."""
    return run_dedup(Run.of_table(spark, data_dir, "ad_events", **options))


@job
def result_monitor_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain latency statistics for each benchmark run while it writes its output."""
    return run_result_monitor(Run.of_table(spark, data_dir, "result_lines", **options))


def maintain_aggregate_table(
    run: Run, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Maintain ``table`` in the run's folder as the aggregate of all rows so far, and return it.

    ``aggregate`` must have the same input and output columns so that it can merge partial results.
    """
    table = CompactedTable(run.folder / "table", aggregate(df).schema, aggregate)
    run.consume(df, table.add)
    return table.read()


def run_throughput(run: Run) -> DataFrame:
    """Count ``created`` and ``sent`` per endpoint and second. Late rows update the stored counts."""
    deltas = to_queue_deltas(run.rows, "endpoint_id")
    return maintain_aggregate_table(
        run, deltas, lambda df: sum_queue_deltas(df, "endpoint_id")
    )


def run_event_time_means(
    run: Run,
    windows: SlidingWindows = STANDARD_WINDOWS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Compute the mean price per geo and event-time window.

    An event is late for a window if it arrives ``lateness_ms`` or more after the window's end.
    Unlike a watermark, this rule does not depend on micro-batch boundaries.
    """
    run.fix_settings(windows, lateness_ms)
    is_on_time = F.col("ingest_ts") < windows.end() + lateness_ms
    contributions = windows.assign(complete(run.rows), "ts").select(
        "window_start",
        "geo",
        is_on_time.cast("long").alias("event_count"),
        F.when(is_on_time, F.col("price")).alias("price_sum"),
        F.when(is_on_time, F.col("ts")).alias("max_ts"),
        (~is_on_time).cast("long").alias("late_count"),
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("event_count", "price_sum", "late_count")
        )
        return df.groupBy("window_start", "geo").agg(
            *sums, F.max("max_ts").alias("max_ts")
        )

    return maintain_aggregate_table(run, contributions, aggregate_windows).select(
        "window_start",
        "geo",
        "event_count",
        F.try_divide("price_sum", "event_count").alias("avg_price"),
        "max_ts",
        "late_count",
    )


def run_latest_events(run: Run) -> DataFrame:
    """Upsert the event with the greatest ``(ts, ingest_ts, event_id)`` per endpoint and geo."""
    columns = ["endpoint_id", "geo", "event_id", "price", "ts", "ingest_ts"]

    def get_latest_events(df: DataFrame) -> DataFrame:
        event = F.max(F.struct("ts", "ingest_ts", "event_id", "price")).alias("event")
        latest_df = df.groupBy("endpoint_id", "geo").agg(event)
        return latest_df.select("endpoint_id", "geo", "event.*").select(*columns)

    events = _clean_prices(run.rows).dropna(subset=["geo", "ts"]).select(*columns)
    return maintain_aggregate_table(run, events, get_latest_events)


def run_dedup(run: Run) -> DataFrame:
    """Deduplicate on endpoint and ``seq``, keeping the earliest by ``(ingest_ts, event_id)``."""
    keys = ["endpoint_id", "seq"]
    value_cols = ["event_id", "geo", "price", "ts", "ingest_ts"]

    def deduplicate(df: DataFrame) -> DataFrame:
        event = F.min(F.struct("ingest_ts", "event_id", "geo", "price", "ts")).alias(
            "event"
        )
        return (
            df.groupBy(*keys)
            .agg(event)
            .select(*keys, *(f"event.{name}" for name in value_cols))
        )

    return maintain_aggregate_table(
        run, _clean_prices(run.rows).select(*keys, *value_cols), deduplicate
    )


def run_result_monitor(run: Run) -> DataFrame:
    """Aggregate a stream of result lines per run, excluding lines from uncommitted files."""
    results = extract_valid_results(run.rows).select(
        "run_id",
        F.lit(1).alias("result_count"),
        F.col("latency_ms").cast("double").alias("latency_sum"),
        F.col("latency_ms").alias("max_ms"),
        F.col("emit_ts").alias("last_emit_ts"),
        encode_ordered_pair("emit_ts", "latency_ms").alias("last_result"),
    )

    def aggregate_results(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in ("result_count", "latency_sum")),
            *(
                F.max(name).alias(name)
                for name in ("max_ms", "last_emit_ts", "last_result")
            ),
        )

    return maintain_aggregate_table(run, results, aggregate_results).select(
        "run_id",
        "result_count",
        (F.col("latency_sum") / F.col("result_count")).alias("mean_ms"),
        "max_ms",
        "last_emit_ts",
        decode_pair_second("last_result", "last_emit_ts").alias("last_latency_ms"),
    )


def _clean_prices(events: DataFrame) -> DataFrame:
    return events.withColumn("price", finite_or_null("price"))
