"""Per-second counts of events entering and leaving a sender's queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.clock import second_of
from streamlens.operators.running import cumulative_agg, with_running_aggregates


def to_queue_deltas(events: DataFrame, sender_col: str) -> DataFrame:
    """Explode each event into a ``created`` row at ``ts`` and a ``sent`` row at ``ingest_ts``."""

    def build_delta(time_col: str, created: int, sent: int):
        return F.struct(
            second_of(time_col).alias("epoch_sec"),
            F.lit(created).alias("created"),
            F.lit(sent).alias("sent"),
        )

    deltas = F.array(build_delta("ts", 1, 0), build_delta("ingest_ts", 0, 1))
    return events.select(sender_col, F.inline(deltas)).filter(
        F.col("epoch_sec").isNotNull()
    )


def sum_queue_deltas(deltas: DataFrame, sender_col: str) -> DataFrame:
    return deltas.groupBy(sender_col, "epoch_sec").agg(
        F.sum("created").alias("created"), F.sum("sent").alias("sent")
    )


def with_backlog(per_second_counts: DataFrame, sender_col: str) -> DataFrame:
    """Add ``backlog``, the running sum of ``created - sent`` up to and including each second."""
    net_change = F.col("created") - F.col("sent")
    return with_running_aggregates(
        per_second_counts,
        [sender_col],
        "epoch_sec",
        backlog=cumulative_agg(F.sum, net_change),
    )
