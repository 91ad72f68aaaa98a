"""Tests for sink output on disk and its behavior on repeated or incremental loads."""

import pytest
from pyspark.sql import functions as F

from streamlens.plans.runs.comparison import roll_up_sketches, upsert_sketches
from streamlens.plans.runs.merges import merge_results, merge_series
from streamlens.plans.traffic.throughput import export_host_series
from streamlens.plans.windows.means import backfill
from streamlens.sinks.tables import MergedTable, create_local_df
from streamlens.sinks.text import create_batch_sink, create_hourly_rolling_sink
from streamlens.sources.results import (
    MEAN_CSV,
    MEAN_TUPLE,
    PAIR_CSV,
    PAIR_TUPLE,
    read_results,
)
from streamlens.sources.tables import SCHEMAS, read_complete_events, read_table
from streamlens.storage import Location
from tests.awkward_lab import BOUNDARY_MS
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    to_sorted_rows,
    read_text_lines,
)

RESULT_SCHEMA = """
    geo string, latency_ms long, avg_price double, event_count long, max_ts long, ingest_ts long"""


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (MEAN_TUPLE, ["(AF,1250,15.0,2,3000,3500)", "(Q%2CX,-1,NaN,0,7,0)"]),
        (MEAN_CSV, ["AF,1250,3000,15.0,2,3500", "Q%2CX,-1,7,NaN,0,0"]),
        (PAIR_TUPLE, ["(-1,7,0)", "(1250,3000,3500)"]),
        (PAIR_CSV, ["-1,7", "1250,3000"]),
    ],
)
def test_batch_sink_writes_each_layout_idempotently(spark, tmp_path, layout, expected):
    rows = [("AF", 1250, 15.0, 2, 3000, 3500), ("Q,X", -1, None, 0, 7, 0)]
    for batch_id in (3, 4, 4):
        create_batch_sink(layout).write(
            create_local_df(spark, rows, RESULT_SCHEMA), str(tmp_path), batch_id
        )
    assert (
        read_text_lines(tmp_path / "batch=3")
        == read_text_lines(tmp_path / "batch=4")
        == expected
    )


def test_rolling_sink_partitions_by_hour_and_limits_file_size(spark, tmp_path):
    new_year_ms = 1_704_067_200_000
    rows = [("AF", n, 1.0, 1, 0, new_year_ms - 100 + n) for n in range(200)]
    results_df = create_local_df(spark, rows, RESULT_SCHEMA).coalesce(1)
    create_hourly_rolling_sink(PAIR_TUPLE, max_file_bytes=500).write(
        results_df, str(tmp_path), 0
    )
    for hour in ("2023-12-31--23", "2024-01-01--00"):
        assert len(read_text_lines(tmp_path / f"hour={hour}")) == 100
    assert 400 < max(file.stat().st_size for file in tmp_path.rglob("part-*")) <= 500


def test_interrupted_merge_is_recovered_on_retry(spark, tmp_path, monkeypatch):
    schema = "key long, total long"
    table = MergedTable(Location(spark, str(tmp_path)), schema, F.col("key") % 2)

    def merge_totals(version, *rows):
        table.merge(
            create_local_df(spark, rows, schema),
            lambda old_df, new_df: old_df.union(new_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total")),
            version,
        )

    merge_totals(0, (1, 10), (2, 20), (3, 30))
    unaffected_files = set((tmp_path / "rows" / "bucket=0").iterdir())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("streamlens.sinks.tables.replacing", lambda *_: 1 / 0)
        merge_totals(1, (1, 1))
    merge_totals(1, (1, 1))
    merge_totals(2, (3, 3))
    merge_totals(2, (3, 3))
    assert_same_rows(table.read(), [(1, 11), (2, 20), (3, 33)])
    assert set((tmp_path / "rows" / "bucket=0").iterdir()) == unaffected_files


def test_backfill_overwrites_only_requested_time_range(spark, awkward_lab, tmp_path):
    events_df = read_complete_events(spark, awkward_lab)
    time_range = (BOUNDARY_MS, BOUNDARY_MS + 10_000_000)
    corrected_df = events_df.filter(F.col("ingest_ts") < BOUNDARY_MS + 9000).withColumn(
        "price", F.lit(1.0)
    )
    old_rows = to_sorted_rows(backfill(events_df, str(tmp_path / "table")))
    new_rows = to_sorted_rows(backfill(corrected_df, str(tmp_path / "other")))
    expected = [row for row in old_rows if row[0] < time_range[0]] + [
        row for row in new_rows if row[0] >= time_range[0]
    ]
    assert_same_rows(
        backfill(corrected_df, str(tmp_path / "table"), time_range), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table" / "rows")).drop("bucket"), expected
    )

    backfill(corrected_df.limit(0), str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table" / "rows")).isEmpty()


def test_remerging_run_overwrites_only_that_run(spark, tmp_path):
    def merge_lines(*lines):
        rows = [(run_id, "", n, line) for n, (run_id, line) in enumerate(lines)]
        merged_df = merge_results(
            create_local_df(spark, rows, SCHEMAS["result_lines"]), str(tmp_path)
        )
        return merged_df.select("run_id", "file_path", "latency_ms")

    merge_lines((1, "(10,0,0)"), (1, "(11,"), (2, "(20,0,0)"), (3, "(30,0,0)"))
    for _ in range(2):
        assert_same_rows(
            merge_lines((1, "(12,0,0)"), (3, "(30,")), [(1, "", 12), (2, "", 20)]
        )
    assert spark.read.csv(str(tmp_path / "results"), header=True).count() == 2
    assert not any("(" in line for line in read_text_lines(tmp_path / "results"))
    malformed_df = spark.read.parquet(str(tmp_path / "unreadable"))
    assert_same_rows(malformed_df.select("run_id", "line"), [(3, "(30,")])


def test_merge_limits_lines_per_file_for_large_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamlens.plans.runs.merges.LINES_PER_FILE", 100)
    lines = [(0, "part-0", n, f"({n},0,0)") for n in range(1000)]
    merged_df = merge_results(
        create_local_df(spark, lines, SCHEMAS["result_lines"]), str(tmp_path)
    )
    assert_same_rows(merged_df.select("latency_ms"), zip(range(1000)))
    files = (tmp_path / "results" / "run_id=0").glob("part-*")
    assert max(len(file.read_text().splitlines()[1:]) for file in files) <= 100


def test_merge_writes_one_file_per_small_run(spark, tmp_path):
    def merge_and_read_malformed(run_ids, *lines):
        rows = [
            (run_id, "", n, line) for run_id in run_ids for n, line in enumerate(lines)
        ]
        merge_results(
            create_local_df(spark, rows, SCHEMAS["result_lines"]), str(tmp_path)
        )
        return spark.read.parquet(str(tmp_path / "unreadable")).select("run_id", "line")

    # The truncated lines are synthetic test data.
    merge_and_read_malformed([*range(20), 5000], "(1,0,0)", "(2,")
    assert len(list(tmp_path.glob("results/*/*"))) == 21
    assert len(list(tmp_path.glob("unreadable/*/part-*"))) == 2
    assert_same_rows(
        merge_and_read_malformed([0, 5000], "(1,0,0)"),
        [(run_id, "(2,") for run_id in range(1, 20)],
    )


def test_merge_series_is_independent_of_load_order(spark, awkward_lab, tmp_path):
    lines_df = read_table(spark, awkward_lab, "stat_lines")
    for written_ts in (1, 2, 0, 2):
        merged_df = merge_series(
            lines_df.filter(F.col("written_ts") == written_ts), str(tmp_path)
        )
    assert_matches_definition(merged_df, awkward_lab, "merge_stat_files")


def test_reexporting_host_preserves_other_host_partitions(spark, tmp_path):
    def export_rows(*rows):
        schema = "host string, metric string, epoch_sec long, event_count long"
        return export_host_series(create_local_df(spark, rows, schema), str(tmp_path))

    other_host_row = ("../b", "sent", 1, 7)
    updated_rows = [("a", "sent", 9, 1), ("a", "sent", 3, 2)]
    export_rows(("a", "sent", 1, 5), other_host_row)
    assert_same_rows(export_rows(*updated_rows), [*updated_rows, other_host_row])
    (file,) = (tmp_path / "host=a" / "metric=sent").glob("part-*")
    assert file.read_text() == "3,2\n9,1\n"


def test_incremental_sketch_upserts_match_full_load(spark, awkward_lab, tmp_path):
    results_df = read_results(spark, awkward_lab)
    runs_df = read_table(spark, awkward_lab, "bench_runs")
    full_load_df = upsert_sketches(results_df, str(tmp_path / "at once"))
    for parity in (0, 1, 1):
        incremental_df = upsert_sketches(
            results_df.filter(F.col("run_id") % 2 == parity), str(tmp_path / "t")
        )
    assert_same_rows(
        roll_up_sketches(incremental_df, runs_df),
        roll_up_sketches(full_load_df, runs_df),
    )
