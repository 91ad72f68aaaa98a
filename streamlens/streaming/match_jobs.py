"""Streaming one-to-one join.

Keyed state would process all legs of a hot id in one task. Instead, each micro-batch is combined
with the previous one's pending legs and matched by the batch operator, which splits hot ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import job
from streamlens.operators.single_join import (
    EXPIRED,
    MatchRule,
    aggregate_joined_matches,
    match_legs,
    filter_valid_legs,
)
from streamlens.plans.windows.matches import SALE_MATCH_RULE
from streamlens.sinks.tables import BatchTable, replacing
from streamlens.streaming.replay import Replay
from streamlens.streaming.runs import TimedRun, get_max_timestamp


@job
def single_join_stream(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> DataFrame:
    """Classify every leg in a stream as joined, expired or conflicting."""
    run = Replay.of_table(spark, data_dir, "join_legs", **options)
    outcomes = run_single_join(run, run.rows, SALE_MATCH_RULE, strict)
    return outcomes.select("leg_id", "match_id", "side", "outcome", "first_leg_id")


def run_single_join(
    run: TimedRun, legs: DataFrame, rule: MatchRule, strict: bool = False
) -> DataFrame:
    """Write joined matches to ``matches``, and finalized legs to ``legs/outcome=<outcome>``.

    Returns the finalized legs. No state is kept for a match once it has joined or expired.
    """
    run.fix_settings(rule)
    matches = BatchTable(run.folder / "matches")
    output = run.folder / "legs"
    output.make_folder()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        staged = run.stage(batch.unionByName(run.carried_into(batch_id, like=batch)))
        # Defer legs at or after the watermark, since later batches may add more in that range.
        watermark = get_max_timestamp(staged, "ingest_ts") - run.disorder_ms
        is_ready = F.col("ingest_ts") < watermark
        pending = staged.filter(~F.col("is_tick"))
        outcomes = run.stage(
            match_legs(pending.filter(is_ready), rule, strict), "settled"
        )

        is_open = (F.col("outcome") == EXPIRED) & (
            F.col("opened_ts") + rule.timeout_ms >= watermark
        )
        finalized = (
            outcomes.filter(~is_open)
            .drop("is_tick")
            .withColumn("batch", F.lit(batch_id))
        )
        replacing(finalized, "outcome", "batch").parquet(output.path)
        matches.append(aggregate_joined_matches(outcomes, rule), batch_id)
        open_legs = outcomes.filter(is_open).select(*staged.columns)
        run.carry_over(open_legs.unionByName(pending.filter(~is_ready)), batch_id)

    run.consume(run.with_ticks(filter_valid_legs(legs, rule)), process_batch)
    schema = f"{legs.schema.toNullable().toDDL()}, outcome string, first_leg_id long"
    return run.spark.read.schema(schema).parquet(output.path).drop("batch")
