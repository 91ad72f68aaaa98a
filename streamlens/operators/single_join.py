"""One-to-one join of multiple inputs on a shared id, with a timeout.

Each input row is a *leg*. The legs of an id are processed in ``(ingest_ts, leg_id)`` order. The
first opens a match, which is *joined* once it has a leg from every side, or *expired* if it times
out first. The id can then open a new match. A leg whose side is already in the open match is a
*conflict* and leaves the match unchanged.

A leg's outcome therefore depends on all earlier legs with the same id. Most ids have few legs and
are hash-partitioned into blocks. A skewed id that exceeds the block size is split into consecutive
blocks, which are still matched in parallel:

1. each block computes the match it would leave open for every possible initial state;
2. a sequential scan of these small summaries resolves the open match at the start of each block;
3. that match's legs are carried over into the block, which can then be processed independently.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlens.functions.numbers import int_div
from streamlens.operators.fanout import estimate_task_count
from streamlens.operators.leg_blocks import (
    LEG_ORDER,
    CARRYOVER_LEG_SCHEMA,
    BLOCK_SUMMARY_SCHEMA,
    MATCH_RESULT_SCHEMA,
    LegBlock,
    MatchRule,
    carry_over_open_legs,
)
from streamlens.session import parallelism
from streamlens.storage import materialize

JOINED = "joined"
EXPIRED = "expired"
CONFLICT = "conflict"

MIN_BLOCK_LEGS = 4096
MAX_BLOCK_LEGS = 1_000_000


def union_legs(
    inputs: Mapping[str, DataFrame], output_cols: Sequence[str], timeout_ms: int
) -> tuple[DataFrame, MatchRule]:
    """Union named inputs into one DataFrame of legs, using their common columns as join keys.

    Every input must have ``ingest_ts`` and a ``leg_id`` that is unique across all inputs.
    """
    common_cols = reduce(set.intersection, (set(df.columns) for df in inputs.values()))
    join_keys = tuple(sorted(common_cols - set(LEG_ORDER)))
    if not join_keys:
        raise ValueError("the inputs share no field to match on")
    side_by_field = {field: side for side, df in inputs.items() for field in df.columns}
    rule = MatchRule(
        join_keys,
        tuple(inputs),
        {field: side_by_field.get(field) for field in output_cols},
        timeout_ms,
    )
    tagged_inputs = [df.withColumn("side", F.lit(side)) for side, df in inputs.items()]
    legs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_inputs
    )
    return filter_valid_legs(legs, rule), rule


def filter_valid_legs(legs: DataFrame, rule: MatchRule) -> DataFrame:
    """Validate the rule's output fields and drop legs with a null join key or an unknown side."""
    for field, side in rule.fields.items():
        if field not in legs.columns or side not in rule.sides:
            raise ValueError(f"no input has the output field {field!r}")
    return legs.dropna(subset=list(rule.ids)).filter(F.col("side").isin(*rule.sides))


def match_legs(
    legs: DataFrame,
    rule: MatchRule,
    strict: bool = False,
    block_legs: int | None = None,
) -> DataFrame:
    """Add each leg's ``outcome`` and its match's ``first_leg_id``, ``opened_ts``, ``sides_held``.

    Matches still open after the last leg expire. If ``strict``, a conflict fails the query.
    ``block_legs`` is the number of legs a task processes at a time; by default it is derived from
    the input size.
    """
    side_no = F.array_position(F.lit(list(rule.sides)), F.col("side")).cast("int") - 1
    valid_legs = filter_valid_legs(legs, rule).withColumn("side_no", side_no)
    key_counts = valid_legs.groupBy(*rule.ids).count()
    total_legs, max_key_count = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if block_legs is None:
        target_size = total_legs // (4 * parallelism(legs.sparkSession))
        block_legs = min(max(target_size, MIN_BLOCK_LEGS), MAX_BLOCK_LEGS)

    join_keys = list(rule.ids)
    num_blocks = total_legs // block_legs + 1
    num_partitions = min(num_blocks, estimate_task_count(legs, total_legs))
    hashed = valid_legs.withColumn(
        "block", F.pmod(F.xxhash64(*join_keys), F.lit(num_blocks))
    )
    if max_key_count <= block_legs:
        results = _match_blocks(hashed, rule, num_partitions)
    else:
        skewed_keys = materialize(key_counts.filter(F.col("count") > block_legs))
        results = _match_blocks(
            hashed.join(skewed_keys, join_keys, "left_anti"), rule, num_partitions
        ).unionByName(
            _match_skewed_ids(
                valid_legs.join(skewed_keys, join_keys, "left_semi"),
                rule,
                num_partitions,
                block_legs,
            )
        )

    conflict_error = F.raise_error(
        F.format_string("leg %d repeats a side of its open match", "leg_id")
    )
    outcome = (
        F.when(F.col("conflict"), conflict_error if strict else CONFLICT)
        .when(F.col("sides_held") == len(rule.sides), JOINED)
        .otherwise(EXPIRED)
    )
    sides_held = F.when(~F.col("conflict"), F.col("sides_held")).alias("sides_held")
    result_cols = [outcome.alias("outcome"), "first_leg_id", "opened_ts", sides_held]
    return results.select(*legs.columns, *result_cols)


def aggregate_joined_matches(match_results: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per joined match, with its first and last leg times and the output fields."""
    field_aggs = (
        F.max(F.when(F.col("side") == side, F.col(field))).alias(field)
        for field, side in rule.fields.items()
    )
    return (
        match_results.filter(F.col("outcome") == JOINED)
        .groupBy("first_leg_id", *rule.ids, "opened_ts")
        .agg(F.max("ingest_ts").alias("joined_ts"), *field_aggs)
    )


def _match_blocks(legs: DataFrame, rule: MatchRule, num_partitions: int) -> DataFrame:
    return (
        legs.repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: LegBlock(block, rule).settle(),
            _extend_schema(legs, MATCH_RESULT_SCHEMA),
        )
    )


def _match_skewed_ids(
    legs: DataFrame, rule: MatchRule, num_partitions: int, block_legs: int
) -> DataFrame:
    join_keys = list(rule.ids)
    sort_cols = [*rule.ids, *LEG_ORDER]
    blocks = materialize(
        legs.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", int_div(F.monotonically_increasing_id(), block_legs))
    )
    keys_df = legs.select(*join_keys)
    carryover_legs = (
        blocks.select(*sort_cols, "side_no", "block")
        .repartition(num_partitions, *join_keys, "block")
        .groupBy(*join_keys, "block")
        .applyInArrow(
            lambda block: LegBlock(block, rule).summary(),
            _extend_schema(keys_df, BLOCK_SUMMARY_SCHEMA),
        )
        .groupBy(*join_keys)
        .applyInArrow(
            lambda summaries: carry_over_open_legs(summaries, rule),
            _extend_schema(keys_df, CARRYOVER_LEG_SCHEMA),
        )
        .withColumn("lent", F.lit(True))
    )
    results = _match_blocks(
        blocks.unionByName(carryover_legs, allowMissingColumns=True),
        rule,
        num_partitions,
    )
    # Recount legs because a match may span blocks. Conflicts, often numerous, each get their own group.
    match_window = Window.partitionBy(
        "first_leg_id", F.when(F.col("conflict"), F.col("leg_id"))
    )
    original_legs = results.filter(F.col("lent").isNull()).drop("lent")
    return original_legs.withColumn(
        "sides_held", F.count("*").over(match_window).cast("int")
    )


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])
