"""End-to-end benchmarks that run on generated load or in wall-clock time."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from streamlens.catalog import job
from streamlens.functions.clock import batch_timestamp
from streamlens.operators.quantiles import (
    STANDARD_PERCENTS,
    compute_exact_summary,
    count_values,
)
from streamlens.plans.load.events import with_geo_and_price
from streamlens.plans.load.keys import KeyList
from streamlens.plans.load.pacing import generate_steady_timestamps
from streamlens.sinks.tables import create_local_df
from streamlens.sources.tables import Table, read_table
from streamlens.sources.wire import format_wire_line
from streamlens.streaming.closed_windows import narrow_events
from streamlens.streaming.endless_load import EndlessLoad
from streamlens.streaming.mean_jobs import keyed_window_job
from streamlens.streaming.replay import ReplaySource
from streamlens.streaming.runs import (
    LiveRun,
    stop_after_idle,
    get_batch_start_ms,
    claim_run_folder,
)
from streamlens.streaming.workloads import KEYED_AGGREGATION, Workload

LIVE_WORKLOAD = Workload(
    KEYED_AGGREGATION, window_ms=2000, slide_ms=1000, batch_ms=1000, use_window=True
)
WARM_UP_BATCHES = 4
MEASURED_WINDOWS = 4


@job
def generated_load_job(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Generate each endpoint's steady load as wire lines and replay it through the keyed mean."""
    run_folder = claim_run_folder(spark, folder)
    lines_location = run_folder / "wire_lines.parquet"
    if not lines_location.is_complete():
        timestamps = generate_steady_timestamps(
            read_table(spark, data_dir, "endpoints")
        )
        with_geo_and_price(timestamps, KeyList.read(spark, data_dir)).select(
            F.xxhash64("endpoint_id", "seq").alias("line_id"),
            "endpoint_id",
            F.col("ts").alias("ingest_ts"),
            format_wire_line().alias("line"),
        ).write.parquet(lines_location.path, "overwrite")
        lines_location.mark_complete()
    means = keyed_window_job(
        spark, run_folder.path, folder=run_folder.path, strict=True, **options
    )
    return means.drop("window_end", "ingest_ts")


@job
def live_clock_job(
    spark: SparkSession,
    data_dir: str,
    workload: Workload = LIVE_WORKLOAD,
    windows: int = MEASURED_WINDOWS,
    folder: str | None = None,
    batch_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Run a window workload over all wire lines in wall-clock time and measure result latency.

    Lines arrive in their recorded order, spread over at least ``windows`` window lengths.
    Event times are shifted so that each event keeps its recorded ingestion delay.
    ``latency_ms`` is measured from the shifted event time, and ``engine_ms`` from ingestion.
    """
    run_folder = claim_run_folder(spark, folder)
    length_ms = workload.windows().length_ms
    n_batches = math.ceil(windows * length_ms / workload.trigger_ms())
    parse = partial(narrow_events, strict=workload.strict)
    table = Table(spark, data_dir, "wire_lines")
    source = ReplaySource(
        table, run_folder / "replay", parse, batch_bytes, min_batches=n_batches
    )
    delay = F.greatest(F.col("ingest_ts") - F.col("ts"), F.lit(0))
    events = source.stream().withColumn("ts", batch_timestamp() - delay)

    base_options = {
        "trigger_ms": workload.trigger_ms(),
        "stop": stop_after_idle(length_ms),
    }
    run = LiveRun(
        events,
        run_folder.path,
        batch_bytes=source.batch_bytes,
        **(base_options | options),
    )
    results = workload.execute(run, read_table(spark, data_dir, "endpoints"))
    emit_ts = F.col("max_ts") + F.col("latency_ms")
    return results.withColumns(
        {"emit_ts": emit_ts, "engine_ms": emit_ts - F.col("ingest_ts")}
    )


@job
def live_latency_probe(
    spark: SparkSession,
    data_dir: str,
    rate: int | None = None,
    windows: int = MEASURED_WINDOWS,
    workload: Workload = LIVE_WORKLOAD,
    folder: str | None = None,
) -> DataFrame:
    """Measure this cluster's end-to-end latency quantiles under live generated load.

    ``rate`` is in events per second and defaults to the combined configured rate of all endpoints.
    After a warm-up, the run continues for ``windows`` window lengths, and only windows that start
    in that period are measured. ``measured_from`` is the start of that period.
    """
    load, length_ms = EndlessLoad.read(spark, data_dir), workload.windows().length_ms
    rate, warm_up_end_ts = rate or load.planned_rate, None

    def should_stop(progress: list[StreamingQueryProgress]) -> bool:
        nonlocal warm_up_end_ts
        if len(progress) <= WARM_UP_BATCHES:
            return False
        warm_up_end_ts = warm_up_end_ts or round(
            get_batch_start_ms(progress[WARM_UP_BATCHES])
        )
        return (
            get_batch_start_ms(progress[-1])
            >= warm_up_end_ts + windows * length_ms + workload.windows().slide_ms
        )

    results = create_local_df(spark, [], "latency_ms long")
    if load.size and rate:
        run = LiveRun(
            load.lines_per_second(rate), folder, workload.trigger_ms(), should_stop
        )
        results = workload.execute(run, load.endpoints)
        has_start = "window_start" in results.columns
        window_start = (
            F.col("window_start") if has_start else F.col("window_end") - length_ms
        )
        results = results.filter(window_start >= warm_up_end_ts)
    metadata = {
        "offered_rate": F.lit(rate).cast("long"),
        "measured_from": F.lit(warm_up_end_ts).cast("long"),
    }
    histogram = count_values(
        results.withColumns(metadata), list(metadata), "latency_ms"
    )
    summary = compute_exact_summary(histogram, list(metadata), STANDARD_PERCENTS)
    return summary.withColumnRenamed("value_count", "result_count")
