"""Tests that approximate aggregations stay within their error bounds and have exact row counts."""

from pathlib import Path

import pytest

from streamlens import definitions
from streamlens.plans.runs.comparison import tail_latency_rollup
from streamlens.plans.runs.feeds import latency_file_quantiles
from streamlens.plans.windows.skew import join_key_cardinality
from streamlens.streaming.quantile_jobs import (
    latency_feed_quantiles,
    sliding_delay_quantiles,
)
from tests.support import assert_ranks_within, query, to_sorted_rows


@pytest.fixture(params=["large", "awkward"])
def lab(request, data_root, awkward_lab) -> str:
    """Use the largest dataset as well as the edge cases, as sketches are exact on small inputs."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_lab


def aggregate_by_keys(
    data_dir: str, keys: str, agg_expr: str, source: str, clauses: str = ""
) -> dict[tuple, object]:
    relation = (
        f"({definitions.sql(source)})" if source in definitions.names() else source
    )
    groups = query(
        data_dir, f"SELECT {keys}, {agg_expr} FROM {relation} {clauses} GROUP BY ALL"
    )
    return {row[:-1]: row[-1] for row in to_sorted_rows(groups)}


def check_quantiles(result_df, groups: dict[tuple, list], rank_error: float) -> None:
    rows = result_df.collect()
    n_key_cols = len(next(iter(groups)))
    assert sorted(row[:n_key_cols] for row in rows) == sorted(groups)
    for row in rows:
        values = [value for value in groups[row[:n_key_cols]] if value is not None]
        estimates = {
            int(p[1:]) / 100: row[p] for p in result_df.columns if p[1:].isdigit()
        }
        assert row[n_key_cols] == len(values)
        if values:
            assert_ranks_within(values, estimates, rank_error)
        else:
            assert set(estimates.values()) == {None}


def run_with_restart(job, spark, data_dir: str, table_name: str, work_dir: Path):
    half_size = Path(data_dir, f"{table_name}.parquet").stat().st_size // 2 + 1
    job(spark, data_dir, folder=str(work_dir), batch_bytes=half_size, max_steps=1)
    return job(spark, data_dir, folder=str(work_dir), batch_bytes=half_size)


def test_file_quantiles(spark, lab):
    latencies_by_run = aggregate_by_keys(lab, "run_id", "list(latency_ms)", "latencies")
    result_df = latency_file_quantiles(spark, lab)
    check_quantiles(result_df, latencies_by_run, 0.001)
    assert all(
        row.bad_lines == latencies_by_run[row[:1]].count(None)
        for row in result_df.collect()
    )


def test_feed_quantiles(spark, lab, tmp_path):
    keys = "run_id, ingest_ts // 2000 * 2000"
    where_clause = "WHERE latency_ms IS NOT NULL"
    latencies_by_window = aggregate_by_keys(
        lab, keys, "list(latency_ms)", "latencies", where_clause
    )
    result_df = run_with_restart(
        latency_feed_quantiles, spark, lab, "latency_lines", tmp_path
    )
    check_quantiles(result_df, latencies_by_window, 0.01)


def test_delay_quantiles(spark, lab, tmp_path):
    window_start = "(ingest_ts // 2000 - range) * 2000"
    clauses = ", range(4) WHERE ts IS NOT NULL"
    delays_by_window = aggregate_by_keys(
        lab, window_start, "list(ingest_ts - ts)", "ad_events", clauses
    )
    result_df = run_with_restart(
        sliding_delay_quantiles, spark, lab, "ad_events", tmp_path
    )
    check_quantiles(result_df, delays_by_window, 0.01)


def test_tail_latencies(spark, lab):
    groups = {}
    join_clause = "JOIN bench_runs USING (run_id)"
    for keys in (
        "'usecase', engine, usecase",
        "'engine', engine, ''",
        "'all', '' AS e, '' AS u",
    ):
        groups |= aggregate_by_keys(
            lab, keys, "list(latency_ms)", "results", join_clause
        )
    check_quantiles(tail_latency_rollup(spark, lab), groups, 0.005)


def test_join_key_cardinality(spark, lab):
    agg_expr = "[count(*), count(DISTINCT (geo, price + 0))]"
    counts_by_window = aggregate_by_keys(
        lab, "window_start", agg_expr, "windowed_events"
    )
    rows = join_key_cardinality(spark, lab).collect()
    assert len(rows) == len(counts_by_window)
    for row in rows:
        n_events, n_keys = counts_by_window[row[:1]]
        assert 1 <= row.join_keys <= row.event_count == n_events
        assert abs(row.join_keys - n_keys) <= max(0.05 * n_keys, 2)
