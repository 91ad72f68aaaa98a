"""Sustainable throughput analysis based on sender queue sizes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.running import (
    after,
    before,
    cumulative_agg,
    with_running_aggregates,
)
from streamlens.plans.runs.latency import compute_latency_per_second
from streamlens.plans.traffic.queues import DEFAULT_QUEUE_LIMIT
from streamlens.sources.results import read_results
from streamlens.sources.series import select_queue_sizes, read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

_MAX_TIME_SENTINEL = 2**62


def flag_sustained_runs(
    samples: DataFrame, runs: DataFrame, limit: int = DEFAULT_QUEUE_LIMIT
) -> DataFrame:
    """Add sender totals and a ``sustained`` flag (no queue exceeded ``limit``) to ``runs``."""

    def metric_value(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("amount"))

    host_stats = samples.groupBy("run_id", "host").agg(
        F.sum(metric_value("created")).alias("created"),
        F.sum(metric_value("sent")).alias("sent"),
        F.avg(metric_value("sent")).alias("rate"),
        F.max(metric_value("queued")).alias("peak"),
        F.min(F.when(metric_value("queued") > limit, F.col("epoch_sec"))).alias(
            "breach"
        ),
    )
    run_stats = host_stats.groupBy("run_id").agg(
        F.sum("created").alias("created_total"),
        F.sum("sent").alias("sent_total"),
        F.sum("rate").alias("sent_rate"),
        F.max("peak").alias("peak_queue"),
        (F.max("peak") <= limit).alias("sustained"),
        F.min("breach").alias("first_breach_sec"),
    )
    return runs.join(run_stats, "run_id", "left")


@job
def run_sustainability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine from sender metrics whether each run sustained its load."""
    runs = read_table(spark, data_dir, "bench_runs")
    return flag_sustained_runs(read_samples(spark, data_dir), runs.select("run_id"))


def find_max_sustained_rates(
    samples: DataFrame, runs: DataFrame, limit: int = DEFAULT_QUEUE_LIMIT
) -> DataFrame:
    """Return the max sustained rate, min failed rate and speedup over the smallest cluster."""
    sustained = F.col("sustained")
    rate = F.col("offered_rate")
    best_rate = F.col("best_rate")
    queue_samples = samples.filter(F.col("metric") == "queued")
    flagged_runs = flag_sustained_runs(
        queue_samples, runs.filter(F.col("end_ts").isNotNull()), limit
    )
    rates_by_size = (
        flagged_runs.filter(sustained.isNotNull())
        .groupBy("engine", "usecase", "workers")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(sustained).alias("sustained_runs"),
            F.max(F.when(sustained, rate)).alias("best_rate"),
            F.min(F.when(~sustained, rate)).alias("lowest_failed_rate"),
        )
    )
    baseline_rate = F.min_by(best_rate, F.when(best_rate > 0, F.col("workers")))
    workload_window = Window.partitionBy("engine", "usecase")
    return rates_by_size.withColumn(
        "speedup", best_rate / baseline_rate.over(workload_window)
    )


@job
def sustainable_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each engine's maximum sustained rate per workload and cluster size."""
    return find_max_sustained_rates(
        read_samples(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


def join_latency_with_queues(results: DataFrame, samples: DataFrame) -> DataFrame:
    """As-of join per-second latency with the sum of the senders' last known queue sizes.

    To avoid a cross join of seconds and hosts, each sample is converted to deltas to its run's
    totals. These are unioned with the seconds that have results and accumulated in time order.
    """
    per_second = compute_latency_per_second(results).select(
        "run_id", "epoch_sec", "result_count", "mean_ms"
    )
    timeline = (
        per_second.unionByName(
            _compute_queue_deltas(select_queue_sizes(samples)), allowMissingColumns=True
        )
        .groupBy("run_id", "epoch_sec")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("result_count", "mean_ms", "oldest")
            ),
            *(F.sum(name).alias(name) for name in ("hosts", "queued")),
        )
    )
    running_totals = with_running_aggregates(
        materialize(timeline),
        ["run_id"],
        "epoch_sec",
        hosts=cumulative_agg(F.sum, "hosts"),
        queued=cumulative_agg(F.sum, "queued"),
        oldest=cumulative_agg(F.max, "oldest"),
    )
    return running_totals.filter(F.col("result_count").isNotNull()).select(
        *per_second.columns,
        F.zeroifnull("hosts").alias("hosts"),
        "queued",
        (F.col("epoch_sec") - F.col("oldest")).alias("staleness_s"),
    )


@job
def latency_vs_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's latency with the last known sender queue sizes."""
    return join_latency_with_queues(
        read_results(spark, data_dir), read_samples(spark, data_dir)
    )


def _compute_queue_deltas(queue_sizes: DataFrame) -> DataFrame:
    """Return ``hosts`` and ``queued`` deltas and any new ``oldest`` timestamp per run and second.

    A sample is valid until the next sample from its host. A timestamp becomes the oldest valid one
    once all earlier samples have expired, provided one of its own samples is still valid.
    """
    epoch_sec = F.col("epoch_sec")
    valid_to = F.col("lapse")
    host_keys = ["run_id", "host"]
    samples = materialize(queue_sizes)
    intervals = materialize(
        with_running_aggregates(
            samples, host_keys, "epoch_sec", lapse=after(F.min, epoch_sec)
        )
    )
    additions = intervals.select("run_id", epoch_sec, F.lit(1).alias("hosts"), "queued")
    retractions = intervals.filter(valid_to.isNotNull()).select(
        "run_id", valid_to, F.lit(-1), -F.col("queued")
    )
    max_valid_to = F.max(F.coalesce(valid_to, F.lit(_MAX_TIME_SENTINEL)))
    expiries = intervals.groupBy("run_id", epoch_sec).agg(max_valid_to.alias("lapse"))
    oldest_from = F.greatest(epoch_sec, "all_lapsed")
    oldest_updates = (
        with_running_aggregates(
            expiries, ["run_id"], "epoch_sec", all_lapsed=before(F.max, valid_to)
        )
        .filter(oldest_from < valid_to)
        .select("run_id", oldest_from.alias("epoch_sec"), epoch_sec.alias("oldest"))
    )
    return additions.union(retractions).unionByName(
        oldest_updates, allowMissingColumns=True
    )
