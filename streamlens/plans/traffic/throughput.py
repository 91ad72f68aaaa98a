"""Throughput of an endpoint's two stages: the producer creates events, the consumer sends them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.clock import second_of
from streamlens.functions.numbers import int_div
from streamlens.operators.lookup import join_lookup
from streamlens.operators.traffic import to_queue_deltas, sum_queue_deltas, with_backlog
from streamlens.session import parallelism
from streamlens.sinks.tables import read_partitioned, replacing
from streamlens.sources.series import METRICS
from streamlens.sources.tables import read_table
from streamlens.storage import Location, new_temp_path

DEFAULT_LOG_INTERVAL = 1_000_000

_STAGE_KEYS = ["endpoint_id", "stage"]


def explode_stages(events: DataFrame) -> DataFrame:
    """Return one row per event and ``stage``, dropping stages whose ``time`` is null."""
    stages = F.stack(F.lit(2), F.lit("producer"), "ts", F.lit("consumer"), "ingest_ts")
    return events.select("*", stages.alias("stage", "time")).filter(
        F.col("time").isNotNull()
    )


def compute_cumulative_throughput(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute events per second since each stage's start, sampled every ``log_interval`` events.

    Only the last sample in each second is kept. Throughput is 0 in the first second.
    """
    interval = F.when(F.col("log_interval") >= 1, F.col("log_interval"))
    is_sampled = F.col("seq") % interval.otherwise(DEFAULT_LOG_INTERVAL) == 0
    intervals = endpoints.select("endpoint_id", "log_interval")
    events_with_interval = join_lookup(
        events, intervals, "endpoint_id", spread_by="seq", how="left"
    )
    samples = (
        explode_stages(events_with_interval.filter(is_sampled))
        .groupBy(*_STAGE_KEYS, second_of("time").alias("epoch_sec"))
        .agg(F.max("seq").alias("record_index"))
    )
    starts = (
        explode_stages(events)
        .groupBy(*_STAGE_KEYS)
        .agg(second_of(F.min("time")).alias("start_sec"))
    )
    elapsed = F.col("epoch_sec") - F.col("start_sec")
    throughput = F.when(elapsed == 0, 0).otherwise(int_div("record_index", elapsed))
    return (
        samples.join(starts, _STAGE_KEYS)
        .withColumn("throughput", throughput)
        .drop("start_sec")
    )


@job
def throughput_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running average throughput of each endpoint's producer and consumer."""
    return compute_cumulative_throughput(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "endpoints"),
    )


def compute_overall_throughput(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute each stage's runtime in whole seconds and its throughput in events per second.

    Throughput is null if the runtime is under one second.
    """
    totals = (
        explode_stages(events)
        .groupBy(*_STAGE_KEYS)
        .agg(
            F.count("*").alias("event_count"),
            second_of(F.max("time") - F.min("time")).alias("runtime_s"),
        )
    )
    throughput = int_div("event_count", F.nullifzero("runtime_s")).alias("throughput")
    return totals.join(endpoints, "endpoint_id", "left").select(
        *_STAGE_KEYS, "host", "event_count", "runtime_s", throughput
    )


@job
def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total runtime and overall throughput of each endpoint's producer and consumer."""
    return compute_overall_throughput(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "endpoints"),
    )


def host_series(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute ``created``, ``sent`` and ``queued`` per second across each host's endpoints."""
    valid_events = events.filter(F.col("ts").isNotNull())
    host_events = join_lookup(
        valid_events,
        endpoints.select("endpoint_id", "host"),
        "endpoint_id",
        spread_by="ts",
    )
    counts_per_second = with_backlog(
        sum_queue_deltas(to_queue_deltas(host_events, "host"), "host"), "host"
    )
    return counts_per_second.withColumnRenamed("backlog", "queued").unpivot(
        ["host", "epoch_sec"], list(METRICS), "metric", "event_count"
    )


def export_host_series(series: DataFrame, folder: str) -> DataFrame:
    """Write one sorted ``second,count`` file per host and metric, replacing those hosts' old ones.

    Returns what the folder then holds. Host names are percent-encoded in folder names.
    """
    spark = series.sparkSession
    partition_cols = ["host", "metric"]
    encoded = series.withColumn("host", F.url_encode("host")).repartition(
        parallelism(spark), *partition_cols
    )
    replacing(
        encoded.sortWithinPartitions(*partition_cols, "epoch_sec"), *partition_cols
    ).csv(folder)
    schema = "epoch_sec long, event_count long, host string, metric string"
    stored = read_partitioned(Location(spark, folder), "csv", schema)
    host = F.url_decode(F.coalesce("host", F.lit(""))).alias("host")
    return stored.select(host, "metric", "epoch_sec", "event_count")


@job
def host_metrics_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each sending host's per-second created, sent and queued series as CSV files."""
    series = host_series(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "endpoints"),
    )
    return export_host_series(series, folder or new_temp_path(spark, "host-series"))
