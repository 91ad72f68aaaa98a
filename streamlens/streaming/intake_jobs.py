"""Ingestion jobs: parsing, throughput measurement and stall detection."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.numbers import floor_div
from streamlens.sinks.tables import BatchTable, replacing
from streamlens.sources.files import ORIGIN_COLUMNS, with_line_ids
from streamlens.sources.wire import STATUS_OK, parse_wire_lines
from streamlens.streaming.runs import Run
from streamlens.streaming.table_jobs import maintain_aggregate_table

SESSION_GAP_MS = 8000

log = logging.getLogger(__name__)


@job
def parse_events(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> DataFrame:
    """Parse wire lines into a typed event table, quarantining invalid lines with the reason."""
    return run_parser(Run.of_table(spark, data_dir, "wire_lines", **options), strict)


@job
def drain_job(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Consume and discard every wire line to measure raw ingestion throughput."""
    return run_drain(Run.of_table(spark, data_dir, "wire_lines", **options))


@job
def intake_sessions_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sessionize each endpoint's arrivals and report the stalls between sessions."""
    return run_sessions(Run.of_table(spark, data_dir, "wire_lines", **options))


def run_parser(run: Run, strict: bool = False) -> DataFrame:
    """Append valid events to ``parsed/table=events`` and the rest to ``parsed/table=quarantine``.

    Only quarantined rows keep the raw line. Returns the rows of both tables with their ``status``.
    """
    is_valid = F.col("status") == STATUS_OK
    parsed = parse_wire_lines(run.rows, strict).withColumn(
        "line", F.when(~is_valid, F.col("line"))
    )
    output = run.folder / "parsed"
    output.make_folder()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = F.when(is_valid, "events").otherwise("quarantine")
        routed = with_line_ids(batch).withColumns(
            {"table": table, "batch": F.lit(batch_id)}
        )
        replacing(routed, "table", "batch").parquet(output.path)

    run.consume(parsed, write_batch)
    stored = run.spark.read.schema(parsed.drop(*ORIGIN_COLUMNS).schema).parquet(
        output.path
    )
    return stored.drop("line", "table", "batch")


def run_drain(run: Run) -> DataFrame:
    """Read every line in full without writing any, and return the totals as a single row.

    Each micro-batch's counts and throughput are logged and appended to the ``intake`` table.
    """
    metrics_table = BatchTable(
        run.folder / "intake",
        "lines_read long, bytes_read long, lines_per_second double",
    )
    output = run.folder / "text"
    output.make_folder()

    def record_metrics(batch: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        line_count, byte_count = batch.agg(
            F.count("*"), F.sum(F.octet_length("line"))
        ).first()
        rate = line_count / (time.perf_counter() - start_time)
        log.info(
            "batch %d: took in %d lines at %.0f per second", batch_id, line_count, rate
        )
        metrics = run.spark.range(1).select(
            F.lit(line_count).cast("long").alias("lines_read"),
            F.lit(byte_count or 0).cast("long").alias("bytes_read"),
            F.lit(rate).alias("lines_per_second"),
        )
        metrics_table.append(metrics, batch_id)

    run.consume(run.rows.select("line"), record_metrics)
    return metrics_table.read().agg(
        F.zeroifnull(F.sum("lines_read")).alias("lines_read"),
        F.zeroifnull(F.sum("bytes_read")).alias("bytes_read"),
        F.lit(run.spark.read.text(output.path).count())
        .cast("long")
        .alias("lines_written"),
    )


def run_sessions(run: Run, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Maintain a table of sessions in which consecutive arrivals are at most ``gap_ms`` apart.

    Sessions are never final, since a late row may extend one or merge it with the next. Returns
    the sessions, each with the ``stall_ms`` since the endpoint's previous session.
    """
    run.fix_settings(gap_ms)
    endpoint_window = Window.partitionBy("endpoint_id").orderBy("first_ts")
    preceding_rows = endpoint_window.rowsBetween(Window.unboundedPreceding, -1)
    stall_ms = F.col("first_ts") - F.max("last_ts").over(preceding_rows)
    agg_exprs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("line_count").alias("line_count"),
    ]

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        # Intervals that start in the same gap-sized bucket share a session, so pre-aggregating
        # leaves few rows even for the busiest endpoint.
        buckets = intervals.groupBy("endpoint_id", floor_div("first_ts", gap_ms)).agg(
            *agg_exprs
        )
        sessionized = buckets.withColumn("stall", stall_ms).withColumn(
            "session", F.count_if(F.col("stall") > gap_ms).over(endpoint_window)
        )
        return (
            sessionized.groupBy("endpoint_id", "session")
            .agg(*agg_exprs)
            .drop("session")
        )

    ts_columns = (F.col("ingest_ts").alias(name) for name in ("first_ts", "last_ts"))
    arrivals = run.rows.select("endpoint_id", *ts_columns, F.lit(1).alias("line_count"))
    return maintain_aggregate_table(run, arrivals, merge_sessions).withColumn(
        "stall_ms", stall_ms
    )
