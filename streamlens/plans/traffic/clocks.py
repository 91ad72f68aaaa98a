"""Sender clock skew. A sender clock that is ahead of the receiver's understates every latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.functions.aggregates import sum_if
from streamlens.operators.lookup import join_lookup
from streamlens.operators.quantiles import compute_exact_summary, count_values
from streamlens.sources.tables import read_table


def estimate_clock_offsets(events: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return a lower bound on each host's clock offset (``ahead_ms``) and its corrected delays.

    An event cannot arrive before it is created, so the most negative delay bounds the offset. The
    correction shifts all of a host's delays equally, so it is applied after aggregation.
    """
    valid_events = events.filter(F.col("ts").isNotNull()).select(
        "endpoint_id", "ts", "ingest_ts"
    )
    host_events = join_lookup(
        valid_events,
        endpoints.select("endpoint_id", "host"),
        "endpoint_id",
        spread_by="ts",
    )
    delay_histogram = count_values(
        host_events, ["host"], F.col("ingest_ts") - F.col("ts")
    )
    early_count = sum_if(F.col("value") < 0, "weight").alias("early_count")
    offset_ms = F.greatest(-F.col("min_ms"), F.lit(0))
    return compute_exact_summary(
        delay_histogram, ["host"], (50, 95), early_count
    ).select(
        "host",
        F.col("value_count").alias("event_count"),
        "early_count",
        offset_ms.alias("ahead_ms"),
        *((F.col(name) + offset_ms).alias(name) for name in ("mean_ms", "p50", "p95")),
    )


@job
def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts whose clocks run ahead and report their skew-corrected delivery delay."""
    events = read_table(spark, data_dir, "ad_events")
    return estimate_clock_offsets(events, read_table(spark, data_dir, "endpoints"))
