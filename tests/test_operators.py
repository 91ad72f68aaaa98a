"""Test that skew-handling operators match their single-task reference implementations."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamlens.operators.fanout import replicate_with_index, tiled_join
from streamlens.operators.lookup import join_lookup
from streamlens.operators.quantiles import compute_exact_summary, count_values
from streamlens.operators.running import (
    after,
    before,
    group_agg,
    cumulative_agg,
    with_running_aggregates,
)
from streamlens.operators.window_joins import (
    PairSampling,
    assign_cells_to_groups,
    composite_key,
)
from streamlens.operators.window_means import compute_window_means
from streamlens.operators.windows import SlidingWindows
from streamlens.session import defaults, parallelism
from streamlens.sinks.tables import create_local_df
from tests.support import assert_same_rows


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_native_window_functions(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aab") if n % 9 else None,
            rng.randrange(-40, 40) * 4096,
            n,
            n % 7 or None,
        )
        for n in range(600)
    ]
    df = create_local_df(spark, rows, "key string, at long, tie long, value long")
    window_spec = Window.partitionBy("key").orderBy("at", "tie")
    expected = df.select(
        "*",
        F.sum("value").over(window_spec),
        F.max("tie").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("tie").over(window_spec.rowsBetween(1, Window.unboundedFollowing)),
        F.sum("value").over(Window.partitionBy("key")),
    )
    aggregates = {
        "a": cumulative_agg(F.sum, "value"),
        "b": before(F.max, "tie"),
        "c": after(F.min, "tie"),
        "d": group_agg(F.sum, "value"),
    }
    assert_same_rows(
        with_running_aggregates(df, ["key"], "at", ["tie"], **aggregates), expected
    )


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(2)
    percentiles = (5, 7, 50, 95, 99)
    value_range = range(-90_000, 90_000, 997)
    groups = {n: sorted(rng.choices(value_range, k=n)) for n in (1, 2, 20, 100, 301)}
    df = create_local_df(
        spark, [(n, v) for n in groups for v in groups[n]], "n long, v long"
    )
    expected = [
        (
            n,
            n,
            group[0],
            fmean(group),
            group[-1],
            *(group[(p * n - 1) // 100] for p in percentiles),
        )
        for n, group in groups.items()
    ]
    assert_same_rows(
        compute_exact_summary(count_values(df, ["n"], "v"), ["n"], percentiles),
        expected,
    )


def test_replicated_rows_are_balanced_across_partitions(spark):
    counts = [(1, 50_000), (2, 3), (3, 0), (4, -1), (5, None)]
    replicated_df = replicate_with_index(
        create_local_df(spark, counts, "id long, n long"), "n", "copy"
    )
    expected = [(id_, n, index) for id_, n in counts for index in range(n or 0)]
    assert_same_rows(replicated_df, expected)
    assert max_partition_fraction(replicated_df) < 1.5 / parallelism(spark)


def test_tiled_join_distributes_hot_key_and_matches_inner_join(spark):
    keys = [0] * 200 + [None, None, *range(20)]
    left_df = create_local_df(
        spark, [(key, n) for n, key in enumerate(keys)], "k long, l long"
    )
    right_df = left_df.toDF("k", "r").filter(F.col("k") != 7)
    joined_df = tiled_join(left_df.union(left_df), right_df, ["k"], tile_rows=16)
    assert_same_rows(joined_df, left_df.union(left_df).join(right_df, "k"))
    assert max_partition_fraction(joined_df) < 2 / parallelism(spark)


def test_non_broadcast_lookup_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr("streamlens.operators.lookup.MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(4000, numPartitions=1).withColumn(
        "key", F.least("id", F.lit(1))
    )
    lookup_df = create_local_df(spark, [(1, "hot")], "key long, name string")
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            max_partition_fraction(
                join_lookup(skewed_df, lookup_df, "key", spread_by="id")
            )
            <= 0.5
        )


@pytest.mark.parametrize(("length", "slide"), [(10, 10), (10, 4), (60, 2), (101, 3)])
def test_window_means_support_any_length_and_slide(spark, length, slide):
    rng = random.Random(length)
    events = [
        (rng.choice("ab"), rng.random(), rng.randrange(-3, 4), rng.randrange(-400, 400))
        for _ in range(120)
    ]
    window_events = defaultdict(list)
    for geo, price, ts, ingest_ts in events:
        for start in range(ingest_ts - length + 1, ingest_ts + 1):
            if start % slide == 0:
                window_events[start, geo].append((ts, ingest_ts, price))
    expected = [
        (*group, fmean(row[2] for row in rows), len(rows), *max(rows)[:2])
        for group, rows in window_events.items()
    ]
    df = create_local_df(
        spark, events, "geo string, price double, ts long, ingest_ts long"
    )
    assert_same_rows(compute_window_means(df, SlidingWindows(length, slide)), expected)


def test_composite_keys_use_plain_decimal_notation(spark):
    keys = [("QX", 10.0), ("QX", 52.25), ("", 1e21), ("A", 1e-5), ("Z", -0.0)]
    keys_df = create_local_df(spark, keys, "geo string, price double").select(
        composite_key()
    )
    assert_same_rows(
        keys_df, zip(["QX10.0", "QX52.25", f"{10**21}.0", "A0.00001", "Z0.0"])
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (SlidingWindows, (5, 6)),
        (SlidingWindows, (5, 0)),
        (PairSampling, (0,)),
        (PairSampling, (1, "now")),
    ],
)
def test_invalid_settings_are_rejected(kind, settings):
    with pytest.raises(ValueError):
        kind(*settings)


@pytest.mark.parametrize(
    "windows", [SlidingWindows(8000, 2000), SlidingWindows(5000, 2000)]
)
def test_cells_are_assigned_only_to_requested_groups(spark, windows):
    timestamps_df = spark.range(-30_000, 30_000, 700)
    cells_df = timestamps_df.select(
        "id", windows.pane("id").alias("pane"), (F.col("id") % 3).alias("geo")
    )
    windowed_df = windows.assign(cells_df, "pane")
    group_cols = ["window_start", "geo"]
    groups_df = windowed_df.filter("id % 11 = 0").select(*group_cols).distinct()
    expected = windowed_df.join(groups_df, group_cols, "left_semi")
    assert_same_rows(
        assign_cells_to_groups(cells_df, groups_df, windows).select(*expected.columns),
        expected,
    )
