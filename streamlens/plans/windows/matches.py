"""Batch jobs that match each view to its purchase and receipt from stored join legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.single_join import (
    EXPIRED,
    MatchRule,
    aggregate_joined_matches,
    match_legs,
)
from streamlens.sources.tables import read_table
from streamlens.storage import new_temp_path

SALE_MATCH_RULE = MatchRule(
    ids=("match_id",),
    sides=("view", "purchase", "receipt"),
    fields={"geo": "view", "price": "purchase", "channel": "receipt"},
    timeout_ms=30_000,
)


@job
def single_join(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Return one row for each view, purchase and receipt matched by ID within the timeout.

    All legs are written to ``legs``, with conflicting ones in the ``outcome=conflict`` partition.
    """
    classified_legs = match_legs(
        read_table(spark, data_dir, "join_legs"), SALE_MATCH_RULE, strict
    )
    legs_path = f"{folder or new_temp_path(spark, 'single-join')}/legs"
    classified_legs.write.partitionBy("outcome").parquet(legs_path)
    return aggregate_joined_matches(
        spark.read.schema(classified_legs.schema).parquet(legs_path), SALE_MATCH_RULE
    )


@job
def single_join_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of matches that timed out before completing, with their expiry times."""
    classified_legs = match_legs(
        read_table(spark, data_dir, "join_legs"), SALE_MATCH_RULE
    )
    expired_ts = (F.col("opened_ts") + SALE_MATCH_RULE.timeout_ms).alias("expired_ts")
    return classified_legs.filter(F.col("outcome") == EXPIRED).select(
        "leg_id", "match_id", "side", "ingest_ts", expired_ts, "sides_held"
    )
