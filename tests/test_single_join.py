"""Test the one-to-one join against a sequential reference implementation."""

import random

import pytest
from pyspark.errors import PySparkException

from streamlens.operators.single_join import (
    MatchRule,
    aggregate_joined_matches,
    union_legs,
    match_legs,
)
from streamlens.sinks.tables import create_local_df
from tests.support import assert_same_rows

RULE = MatchRule(("id",), ("a", "b", "c"), {}, timeout_ms=30)
LEGS_SCHEMA = "id long, ingest_ts long, leg_id long, side string"


def match_sequentially(legs: list[tuple]) -> list[tuple]:
    matches, assignments = {}, []
    for leg in sorted(legs):
        join_key, ingest_ts, leg_id, side = leg
        match = matches.get(join_key)
        if (
            not match
            or len(match["sides"]) == 3
            or ingest_ts > match["opened"] + RULE.timeout_ms
        ):
            match = matches[join_key] = {
                "first": leg_id,
                "opened": ingest_ts,
                "sides": set(),
            }
        assignments.append((leg, match, side in match["sides"]))
        match["sides"].add(side)

    def resolve_outcome(match: dict, is_duplicate: bool) -> tuple:
        side_count = None if is_duplicate else len(match["sides"])
        outcome = {None: "conflict", 3: "joined"}.get(side_count, "expired")
        return outcome, match["first"], match["opened"], side_count

    return [
        (*leg, *resolve_outcome(match, is_duplicate))
        for leg, match, is_duplicate in assignments
    ]


def generate_edge_case_legs() -> list[tuple]:
    """Generate legs for small and hot keys at varied rates, with round-robin, missing or rare sides."""
    rng, legs = random.Random(7), []
    side_generators = [
        lambda n: "abc"[n % 3],
        lambda n: "a",
        lambda n: rng.choice("abc"),
    ]
    side_generators += [
        lambda n: rng.choice("ab"),
        lambda n: rng.choice("a" * 30 + "bbc"),
    ]
    gaps_ms = [[0], [0, 0, 0, 1], [1], [0, 10, 15], [1, 30, 31]]
    for key in range(60):
        ingest_ts = 0
        for n in range(150 if key < 25 else 4):
            ingest_ts += rng.choice(gaps_ms[key // 5 % 5])
            legs.append(
                (2**60 + key, ingest_ts, 2**60 + len(legs), side_generators[key % 5](n))
            )
    rng.shuffle(legs)
    return legs


@pytest.mark.parametrize("block_legs", [1, 7, 50, None])
def test_matching_is_independent_of_block_size(spark, block_legs):
    legs = generate_edge_case_legs()
    outcomes_df = match_legs(
        create_local_df(spark, legs, LEGS_SCHEMA), RULE, block_legs=block_legs
    )
    assert_same_rows(outcomes_df, match_sequentially(legs))


def test_join_keys_are_inferred_from_shared_columns(spark):
    common_schema = "shop string, order long, leg_id long, ingest_ts long"
    views = [
        ("x", 1, 1, 0, "AF"),
        ("y", 1, 2, 0, "AX"),
        ("x", 1, 3, 20, "AL"),
        (None, 1, 4, 0, ""),
    ]
    sales = [("x", 1, 5, 10, 1.0), ("y", 1, 6, 31, 2.0), ("x", 1, 7, 50, None)]
    inputs = {
        "view": create_local_df(spark, views, f"{common_schema}, geo string"),
        "sale": create_local_df(spark, sales, f"{common_schema}, price double"),
    }
    legs_df, rule = union_legs(inputs, ["geo", "price"], timeout_ms=30)
    matches_df = aggregate_joined_matches(match_legs(legs_df, rule), rule)
    assert_same_rows(
        matches_df, [(1, 1, "x", 0, 10, "AF", 1.0), (3, 1, "x", 20, 50, "AL", None)]
    )

    with pytest.raises(ValueError, match="no input has the output field 'channel'"):
        union_legs(inputs, ["geo", "channel"], timeout_ms=30)


def test_strict_mode_fails_on_a_conflict(spark):
    legs_df = create_local_df(spark, [(1, 0, 10, "a"), (1, 5, 11, "a")], LEGS_SCHEMA)
    with pytest.raises(PySparkException, match="leg 11 repeats a side"):
        match_legs(legs_df, RULE, strict=True).collect()
