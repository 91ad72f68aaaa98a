"""Test iterative algorithms and ML models against brute-force references or held-out labels."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise
from statistics import fmean, mean, pstdev, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens import definitions
from streamlens.plans.models import overload
from streamlens.plans.models.host_states import host_state_clusters, with_states
from streamlens.plans.models.regression import (
    forecast_queues,
    latency_model,
    queue_forecast,
)
from streamlens.plans.runs.feeds import sigma_clip_outliers, clipped_latency
from streamlens.plans.runs.phases import latency_phases, phases
from streamlens.sinks.tables import create_local_df
from streamlens.sources.series import read_samples
from streamlens.sources.tables import read_table
from streamlens.storage import materialize
from tests.support import assert_same_rows, run_sql_definition, query, to_sorted_rows


def reference_clip(latencies) -> list[tuple]:
    latencies_by_run, rows = defaultdict(list), []
    for run, latency in latencies:
        latencies_by_run[run].append(Fraction(latency))
    for run, values in latencies_by_run.items():
        remaining, iterations = values, 0
        while True:
            avg, variance = mean(remaining), pvariance(remaining)
            inliers = [
                value for value in remaining if (value - avg) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(remaining):
                break
            remaining, iterations = inliers, iterations + 1
        stats = float(avg), pstdev(remaining), int(min(remaining)), int(max(remaining))
        rows.append(
            (run, iterations, len(remaining), len(values) - len(remaining), *stats)
        )
    return rows


def test_sigma_clipping_removes_outliers_until_convergence(spark, lab):
    latencies = to_sorted_rows(
        run_sql_definition(lab, "latencies")
        .select(["run_id", "latency_ms"])
        .drop_null()
    )
    assert_same_rows(clipped_latency(spark, lab), reference_clip(latencies))


def test_distributed_sigma_clipping_matches_reference(spark):
    sizes = {1: 60, 2: 29, 3: 15}
    latencies = [
        (run, v) for run, n in sizes.items() for v in [*range(n), -900, 10**6, 10**14]
    ]
    df = create_local_df(spark, latencies, "run_id long, latency_ms long")
    assert_same_rows(sigma_clip_outliers(df, max_values=30), reference_clip(latencies))


def phase_sizes(spark, series: list[list[int]], **options) -> list[list[int]]:
    rows = [
        (run, 1000 * t, ms)
        for run, values in enumerate(series)
        for t, ms in enumerate(values)
    ]
    results_df = create_local_df(
        spark, rows, "run_id long, emit_ts long, latency_ms long"
    )
    phase_rows = sorted(phases(results_df, **options).collect())
    return [
        [phase.points for phase in group]
        for _, group in groupby(phase_rows, lambda row: row.run_id)
    ]


@pytest.mark.parametrize(
    ("parts", "max_points"), [(20, 100), (4, 100), (20, 3), (4, 4), (2, 2)]
)
def test_phases_match_brute_force_segmentation(spark, parts, max_points):
    @cache
    def sse(segment):
        return pvariance(map(Fraction, segment)) * len(segment)

    def find_optimal_sizes(points):
        def sort_key(bounds):
            cost = sum(
                sse(points[a:b]) + sse(points) / parts for a, b in pairwise(bounds)
            )
            return cost, len(bounds), bounds

        size = len(points)
        candidates = (
            splits
            for count in range(size)
            for splits in combinations(range(1, size), count)
        )
        return np.diff(
            min(([0, *splits, size] for splits in candidates), key=sort_key)
        ).tolist()

    rng = random.Random(parts)
    series = [tuple(rng.choices(range(4), k=rng.randint(1, 8))) for _ in range(400)]
    actual = phase_sizes(spark, series, penalty=1 / parts, max_points=max_points)
    assert actual == [find_optimal_sizes(points) for points in series]


def test_phases_of_long_series_are_independent_of_max_points(spark):
    rng = random.Random(4)
    signals = [
        lambda t: 7,
        lambda t: t,
        lambda t: t + rng.randrange(900),
        lambda t: rng.randrange(100),
        lambda t: t // 333 % 2,
        lambda t: 5000 * (t in (0, 1234, 2999)) + rng.randrange(9),
        lambda t: int(rng.paretovariate(1)),
    ]
    series = [list(map(signal, range(3000))) for signal in signals]
    assert phase_sizes(spark, series, max_points=40) == phase_sizes(
        spark, series, max_points=3000
    )


def test_phases_match_unpruned_search(spark, lab):
    expected = []
    for run, series in (
        run_sql_definition(lab, "latency_timeline").to_pandas().groupby("run_id")
    ):
        series = series.sort_values("epoch_sec")
        seconds, means = series.epoch_sec.tolist(), series.mean_ms.to_numpy()
        penalty = 0.05 * means.var() * len(means)
        best = [(0.0, 1, [0])]
        for end in range(1, len(means) + 1):
            candidates = (
                (
                    cost + penalty + means[start:end].var() * (end - start),
                    count + 1,
                    [*bounds, end],
                )
                for start, (cost, count, bounds) in enumerate(best)
            )
            best.append(min(candidates))
        for phase_no, (a, b) in enumerate(pairwise(best[-1][2]), 1):
            expected.append(
                (run, phase_no, seconds[a], seconds[b - 1], b - a, fmean(means[a:b]))
            )
    assert_same_rows(latency_phases(spark, lab), expected)


def test_latency_model_matches_least_squares_on_all_results(spark, lab):
    predicate = "latency_ms > 0 AND workers > 0 AND offered_rate > 0 AND window_ms > 0"
    sql = f"FROM ({definitions.sql('results')}) JOIN bench_runs USING (run_id) WHERE {predicate}"
    expected = []
    for group, rows in query(lab, sql).to_pandas().groupby(["engine", "usecase"]):
        load = rows.offered_rate / rows.workers / 1e4
        features = np.column_stack([np.ones(len(rows)), load, np.log(rows.window_ms)])
        observed = np.log(rows.latency_ms)
        fitted = features @ np.linalg.lstsq(features, observed, rcond=1e-10)[0]
        for run, run_rows in rows.assign(observed=observed, fitted=fitted).groupby(
            "run_id"
        ):
            means = math.exp(run_rows.observed.mean()), math.exp(run_rows.fitted.mean())
            expected.append((run, *group, len(run_rows), *means))
    assert_same_rows(latency_model(spark, lab), expected, tolerance=1e-7)


def test_queue_forecast_matches_least_squares(spark, lab):
    samples = to_sorted_rows(run_sql_definition(lab, "current_samples"))
    sizes = {
        ((run, host), ts): n
        for run, host, metric, ts, n in samples
        if metric == "queued"
    }
    examples = [
        (
            (*queue, ts, size, sizes.get((queue, ts + 10))),
            (1, size, sizes[queue, ts - 10]),
        )
        for (queue, ts), size in sizes.items()
        if (queue, ts - 10) in sizes
    ]
    features, targets = zip(
        *((x, row[-1]) for row, x in examples if row[-1] is not None)
    )
    coefficients = np.linalg.lstsq(np.array(features, float), np.array(targets, float))[
        0
    ]
    expected = [(*row, max(float(coefficients @ x), 0.0)) for row, x in examples]
    assert_same_rows(queue_forecast(spark, lab), expected, tolerance=1e-6)


def test_queue_forecast_is_null_when_features_are_collinear(spark):
    linear_samples = [(1, "h", "queued", ts, 10**14 + 3 * ts) for ts in range(40)]
    schema = "run_id long, host string, metric string, epoch_sec long, amount long"
    forecasts = forecast_queues(
        create_local_df(spark, linear_samples, schema)
    ).collect()
    assert [row.forecast for row in forecasts] == [None] * 30


def check_kmeans_converged(clustered_df) -> float:
    """Assert that k-means has converged and return the fraction of unexplained variance."""
    pdf = clustered_df.toArrow().to_pandas()
    points = pdf[["us", "sy", "wa"]].to_numpy()
    states = pdf.state_no.to_numpy()
    distinct_count = len(np.unique(points, axis=0))
    assert sorted(set(states)) == list(range(min(distinct_count, 4)))
    assert len(np.unique(np.column_stack([points, states]), axis=0)) == distinct_count
    centroids = np.array(
        [points[states == state].mean(axis=0) for state in sorted(set(states))]
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), states]
    assert (assigned_distances <= distances.min(axis=1) + 0.5).all()
    return (assigned_distances**2).sum() / max(
        ((points - points.mean(axis=0)) ** 2).sum(), 1
    )


def test_host_state_clusters_explain_most_variance(spark, data_root, awkward_lab):
    for lab in (str(data_root / "sf0.01"), awkward_lab):
        clustered_df = host_state_clusters(spark, lab)
        samples_df = clustered_df.drop("state_no")
        assert check_kmeans_converged(clustered_df) < 0.2
        assert_same_rows(
            samples_df,
            run_sql_definition(lab, "host_samples").select(samples_df.columns),
        )
        assert_same_rows(with_states(samples_df.repartition(7)), clustered_df)


@pytest.mark.parametrize(
    "points",
    [
        [(5, 5, 5)] * 3,
        [(1, 0, 0), (1, 0, 0), (1, 2, 0), (0, 9, 9)],
        [(10**14, 0, 0), *((n, n % 3, -n) for n in range(12))],
        [tuple(random.Random(n).choices(range(100), k=3)) for n in range(300)],
    ],
    ids=["one point", "three points", "far outlier", "no structure"],
)
def test_host_state_clustering_converges_on_edge_cases(spark, points):
    check_kmeans_converged(
        with_states(create_local_df(spark, points, "us long, sy long, wa long"))
    )


def test_overload_is_predicted_for_held_out_runs(spark, data_root, small_lab, tmp_path):
    scored = overload.overload_classifier(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    labeled = [row for row in scored if row.overloaded is not None]
    assert fmean(row.predicted == row.overloaded for row in labeled) >= 0.88

    runs_df = read_table(spark, small_lab, "bench_runs")
    features_df = overload.extract_early_features(
        runs_df, read_samples(spark, small_lab)
    )
    assert (
        overload.score(features_df, str(tmp_path / "model"))
        .dropna(subset="score")
        .count()
        == 4
    )


def test_score_has_no_label_or_temporal_leakage(spark, awkward_lab, tmp_path):
    runs_df = read_table(spark, awkward_lab, "bench_runs")
    samples_df = read_samples(spark, awkward_lab)
    features_df = materialize(overload.extract_early_features(runs_df, samples_df))
    is_early = F.col("epoch_sec") < F.floor(F.col("start_ts") / 1000) + 10
    early_df = (
        samples_df.join(runs_df, "run_id").where(is_early).select(samples_df.columns)
    )
    rounded_features = F.transform("features", lambda value: F.round(value, 6))
    assert_same_rows(
        overload.extract_early_features(runs_df, early_df).select(
            "run_id", rounded_features
        ),
        features_df.select("run_id", rounded_features),
    )

    is_target = F.col("run_id") == runs_df.first().run_id

    def train_and_score(name, labels):
        overload.train(
            features_df.withColumn("overloaded", labels), str(tmp_path / name)
        )
        return (
            overload.score(features_df, str(tmp_path / name))
            .where(is_target)
            .first()
            .score
        )

    positive, negative = (
        F.when(is_target, label).otherwise(F.col("overloaded"))
        for label in (True, False)
    )
    assert train_and_score("yes", positive) == train_and_score("no", negative)
    assert train_and_score("alone", F.when(is_target, True)) == 0.5
