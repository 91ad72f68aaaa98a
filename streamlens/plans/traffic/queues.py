"""Sender queue depths, and the intake rates required to keep the queues within their limits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.clock import second_of
from streamlens.functions.numbers import ceil_div
from streamlens.operators.lookup import join_lookup
from streamlens.operators.running import cumulative_agg, with_running_aggregates
from streamlens.operators.traffic import to_queue_deltas, sum_queue_deltas, with_backlog
from streamlens.sources.tables import read_table
from streamlens.storage import materialize

DEFAULT_QUEUE_LIMIT = 10_000


def compute_queue_depths(events: DataFrame) -> DataFrame:
    """Compute ``created``, ``sent`` and ``backlog`` per endpoint and second with queue activity."""
    deltas = to_queue_deltas(events.filter(F.col("ts").isNotNull()), "endpoint_id")
    return with_backlog(sum_queue_deltas(deltas, "endpoint_id"), "endpoint_id")


@job
def backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's queue depth over time: events created but not yet delivered."""
    return compute_queue_depths(read_table(spark, data_dir, "ad_events")).drop(
        "created", "sent"
    )


def find_over_limit_intervals(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find the maximal intervals with a backlog above the limit, including idle seconds."""
    epoch_sec = F.col("epoch_sec")
    depth = F.col("backlog")
    is_over_limit = depth > F.col("queue_limit")
    was_over_limit = depth - F.col("created") + F.col("sent") > F.col("queue_limit")
    episode_rows = _with_queue_limit(compute_queue_depths(events), endpoints).filter(
        is_over_limit | was_over_limit
    )
    episodes = with_running_aggregates(
        materialize(episode_rows),
        ["endpoint_id"],
        "epoch_sec",
        first_sec=cumulative_agg(F.max, F.when(~was_over_limit, epoch_sec)),
    )
    # An episode's last row is the second in which the backlog dropped back within the limit.
    peak = F.max(F.struct(depth, (-epoch_sec).alias("earliest")))
    return episodes.groupBy("endpoint_id", "first_sec").agg(
        (F.max(epoch_sec) - 1).alias("last_sec"),
        peak["backlog"].alias("peak_backlog"),
        (-peak["earliest"]).alias("peak_sec"),
    )


@job
def backpressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals during which an endpoint's queue stayed above its limit."""
    return find_over_limit_intervals(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "endpoints"),
    )


def find_min_intake_rates(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Find the minimum constant rate that would have kept each endpoint's queue within its limit.

    An interval's required rate is its event count in excess of the limit, divided by its length.
    Each iteration simulates the load at the current rates and raises them to the highest rate
    required by an interval that overflowed. This never overshoots and, like Newton's method,
    converges in a few iterations.
    """
    counts_per_second = (
        events.filter(F.col("ts").isNotNull())
        .groupBy("endpoint_id", second_of("ts").alias("epoch_sec"))
        .agg(F.count("*").alias("created"))
    )
    load = materialize(
        with_running_aggregates(
            counts_per_second,
            ["endpoint_id"],
            "epoch_sec",
            total=cumulative_agg(F.sum, "created"),
        )
    )
    candidates = _estimate_initial_rates(load, endpoints)
    converged = []
    while True:
        results = materialize(_simulate_queues(load, candidates))
        within_limit = F.col("peak_queue") <= F.col("queue_limit")
        converged.append(results.filter(within_limit))
        candidates = (
            results.filter(~within_limit)
            .withColumn("rate", F.col("demand"))
            .select(*candidates.columns)
        )
        if candidates.isEmpty():
            break
    return reduce(DataFrame.unionByName, converged).select(
        "endpoint_id", F.col("rate").alias("required_rate"), "peak_queue", "peak_rate"
    )


@job
def required_intake_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum constant intake rate that keeps each endpoint's queue within its limit."""
    return find_min_intake_rates(
        read_table(spark, data_dir, "ad_events"),
        read_table(spark, data_dir, "endpoints"),
    )


def _with_queue_limit(df: DataFrame, endpoints: DataFrame) -> DataFrame:
    limits = endpoints.filter(F.col("queue_limit") >= 0).select(
        "endpoint_id", "queue_limit"
    )
    return df.join(limits, "endpoint_id", "left").fillna(
        {"queue_limit": DEFAULT_QUEUE_LIMIT}
    )


def _estimate_initial_rates(load: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Compute a lower bound on each rate from the whole recording and its busiest second."""
    load_stats = load.groupBy("endpoint_id").agg(
        F.min("epoch_sec").alias("first_sec"),
        (F.max("epoch_sec") - F.min("epoch_sec") + 1).alias("span"),
        F.max("total").alias("total"),
        F.max("created").alias("peak_rate"),
    )
    limit = F.col("queue_limit")
    overall_rate = ceil_div(F.col("total") - limit, "span")
    rate = F.greatest(overall_rate, F.col("peak_rate") - limit, F.lit(1))
    return (
        _with_queue_limit(load_stats, endpoints)
        .withColumn("rate", rate)
        .drop("span", "total")
    )


def _simulate_queues(load: DataFrame, candidates: DataFrame) -> DataFrame:
    """Simulate the queue at each candidate rate, adding ``peak_queue`` and ``demand``.

    ``demand`` is the highest rate required by any interval with a backlog. The queue depth is the
    cumulative surplus of events over intake, minus its running minimum.
    """
    elapsed = F.col("epoch_sec") - F.col("first_sec") + 1
    rate = F.col("rate")
    surplus = F.col("total") - rate * elapsed
    previous_state = F.struct(
        (surplus - F.col("created") + rate).alias("surplus"),
        (elapsed - 1).alias("elapsed"),
    )
    simulated = with_running_aggregates(
        join_lookup(load, candidates, "endpoint_id", spread_by="epoch_sec"),
        ["endpoint_id"],
        "epoch_sec",
        lowest=cumulative_agg(F.min, previous_state),
    )
    depth = surplus - F.col("lowest.surplus")
    required_rate = rate + ceil_div(
        depth - F.col("queue_limit"), elapsed - F.col("lowest.elapsed")
    )
    return simulated.groupBy(*candidates.columns).agg(
        F.greatest(F.max(depth), F.lit(0)).alias("peak_queue"),
        F.max(required_rate).alias("demand"),
    )
