"""Worker resource usage per run, computed from the hosts' monitor logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.clock import SECOND_MS
from streamlens.functions.numbers import floor_div
from streamlens.sources.monitor import read_host_samples
from streamlens.sources.series import read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

# Bucket size for the range join between runs and monitor samples; roughly one run's duration.
RUN_BUCKET_MS = 60_000


def summarize_resource_usage(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize the monitor samples of each finished run's workers in ``[start_ts, end_ts)``."""
    workers = runs.filter(F.col("end_ts").isNotNull()).select(
        "run_id",
        F.explode(F.array_distinct(F.array_compact("worker_hosts"))).alias("host"),
        "start_ts",
        "end_ts",
    )
    sample_ts = F.col("sample_ts")
    cpu = F.col("us") + F.col("sy")
    sample_stats = materialize(
        samples.groupBy("host", sample_ts).agg(
            F.count("*").alias("samples"),
            F.sum(cpu).alias("cpu_sum"),
            F.max(cpu).alias("cpu_max"),
            F.sum("wa").alias("wait_sum"),
            F.min("free").alias("free"),
            F.sum("bo").alias("bo"),
        )
    )
    # Clamp each run to its host's monitored range, so an invalid end time adds no extra buckets.
    monitored_ranges = sample_stats.groupBy("host").agg(
        F.min(sample_ts).alias("first"), F.max(sample_ts).alias("last")
    )
    first_ts = F.greatest("start_ts", "first")
    last_ts = F.least(F.col("end_ts") - 1, "last")
    buckets = F.sequence(
        floor_div(first_ts, RUN_BUCKET_MS), floor_div(last_ts, RUN_BUCKET_MS)
    )
    usage = (
        workers.join(monitored_ranges, "host")
        .withColumn("bucket", F.explode(F.when(first_ts <= last_ts, buckets)))
        .join(
            sample_stats.withColumn("bucket", floor_div(sample_ts, RUN_BUCKET_MS)),
            ["host", "bucket"],
        )
        .filter(sample_ts.between(first_ts, last_ts))
        .groupBy("run_id", "host")
        .agg(
            F.sum("samples").alias("sample_count"),
            (F.sum("cpu_sum") / F.sum("samples")).alias("cpu_mean"),
            F.max("cpu_max").alias("cpu_max"),
            (F.sum("wait_sum") / F.sum("samples")).alias("wait_mean"),
            F.min("free").alias("min_free_kb"),
            F.sum("bo").alias("blocks_out"),
        )
    )
    worker_usage = workers.select("run_id", "host").join(
        usage, ["run_id", "host"], "left"
    )
    return worker_usage.fillna({"sample_count": 0})


@job
def run_resource_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worker's CPU, memory and disk usage per run, from raw monitor logs."""
    runs = read_table(spark, data_dir, "bench_runs")
    return summarize_resource_usage(read_host_samples(spark, data_dir), runs)


def compute_cpu_costs(
    host_samples: DataFrame, series: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute worker-seconds at 100% CPU per million events sent, by engine and use case.

    Only includes runs that finished, sent events, and have monitor samples for every worker.
    """
    cpu = F.col("cpu_mean")
    monitored_runs = (
        summarize_resource_usage(host_samples, runs)
        .groupBy("run_id")
        .agg(
            (F.sum(cpu) / 100).alias("busy_workers"),
            F.every(cpu.isNotNull()).alias("complete"),
        )
        .filter("complete")
    )
    sent_counts = (
        series.filter(F.col("metric") == "sent")
        .groupBy("run_id")
        .agg(F.sum("amount").alias("events"))
        .filter(F.col("events") > 0)
    )
    busy_s = F.sum(
        F.col("busy_workers") * (F.col("end_ts") - F.col("start_ts")) / SECOND_MS
    )
    return (
        runs.join(monitored_runs, "run_id")
        .join(sent_counts, "run_id")
        .groupBy("engine", "usecase")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("events").alias("event_count"),
            busy_s.alias("busy_s"),
            (busy_s * 1e6 / F.sum("events")).alias("busy_s_per_million"),
        )
    )


@job
def engine_cpu_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report worker CPU time per million events for each engine and workload."""
    runs = read_table(spark, data_dir, "bench_runs")
    return compute_cpu_costs(
        read_host_samples(spark, data_dir), read_samples(spark, data_dir), runs
    )
