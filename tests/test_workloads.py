"""Choosing a workload by its settings, and evaluating a run from the text that it wrote."""

import shutil

import pytest
from pyspark.sql import functions as F

from streamlens.operators.window_joins import count_pairs
from streamlens.operators.windows import SlidingWindows
from streamlens.plans.runs.feeds import latency_file_quantiles
from streamlens.plans.runs.merges import merge_result_files
from streamlens.plans.windows.means import compute_replay_means
from streamlens.sources.tables import read_table
from streamlens.sources.wire import valid_events
from streamlens.streaming.closed_windows import create_wire_event_stream
from streamlens.streaming.join_evaluation import evaluate_join_run, join_run_evaluation
from streamlens.streaming.join_jobs import windowed_join_job, windowed_join_rolling_job
from streamlens.streaming.mean_jobs import keyed_batch_job, run_keyed_means
from streamlens.streaming.replay import Replay
from streamlens.streaming.workloads import (
    JOIN,
    KEYED_AGGREGATION,
    Workload,
    configured_jobs,
)
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    get_batch_bytes,
    read_text_lines,
    write_tables,
)


@pytest.mark.parametrize(
    ("usecase", "style", "definition", "first_folder"),
    [
        (KEYED_AGGREGATION, "microbatch", "keyed_window_job", "batch="),
        (KEYED_AGGREGATION, "continuous", "keyed_window_job", "hour="),
        (KEYED_AGGREGATION, "topology", "incremental_window_job", "batch="),
        (JOIN, "microbatch", "windowed_join_job", "batch="),
        (JOIN, "continuous", "windowed_join_rolling_job", "hour="),
        (JOIN, "topology", "incremental_join_job", "batch="),
    ],
)
def test_each_style_writes_its_results_as_text(
    spark, awkward_lab, tmp_path, usecase, style, definition, first_folder
):
    workload = Workload(
        usecase, 8000, 2000, use_window=True, filter_factor=1000, style=style
    )
    run = Replay.of_table(
        spark, awkward_lab, "wire_lines", folder=str(tmp_path / "run")
    )
    results = workload.execute(run, read_table(spark, awkward_lab, "endpoints"))
    assert_matches_definition(results, awkward_lab, definition)

    text = tmp_path / "run" / "text"
    assert any(text.glob(f"{first_folder}*"))
    if definition == "incremental_join_job":
        expected = sorted(f"{row.latency_ms},{row.max_ts}" for row in results.collect())
        assert read_text_lines(text) == expected
        return
    shutil.copytree(text, tmp_path / "result_lines" / "1")
    merged = merge_result_files(spark, str(tmp_path)).withColumn(
        "geo", F.url_decode("geo")
    )
    fields = ["latency_ms", "max_ts", "ingest_ts"]
    fields += (
        ["geo", "avg_price", "event_count"] if usecase == KEYED_AGGREGATION else []
    )
    assert_same_rows(merged.select(fields), results.select(fields), tolerance=0)


def test_rejected_configurations_say_why_and_read_no_input(spark, tmp_path):
    configs = [
        (1, "WindowedJoin", 8, 2, None, None, 0),
        (2, "Sort", None, None, None, None, None),
    ]
    lab = write_tables(tmp_path, job_configs=configs, endpoints=[])
    configured_jobs(spark, lab, str(tmp_path / "run"))
    first, second = sorted(
        spark.read.parquet(str(tmp_path / "run" / "report")).collect()
    )
    assert "filter factor (0)" in first.reason
    assert "'Sort'" in second.reason


def test_all_configurations_play_one_narrow_sorted_copy(spark, awkward_lab, tmp_path):
    configured_jobs(
        spark, awkward_lab, str(tmp_path), get_batch_bytes(awkward_lab, "wire_lines", 2)
    )
    (copy,) = tmp_path.rglob("sorted")
    assert "line" not in spark.read.parquet(str(copy)).columns


@pytest.mark.parametrize("pieces", [1, 3])
def test_each_interval_gets_a_folder_however_the_input_is_cut(
    spark, awkward_lab, tmp_path, pieces
):
    options = {
        "folder": str(tmp_path),
        "batch_bytes": get_batch_bytes(awkward_lab, "wire_lines", pieces),
    }
    results = (
        keyed_batch_job(spark, awkward_lab, **options).groupBy("batch_start").count()
    )
    folders = (tmp_path / "text").glob("batch*")
    assert {folder.name: len(read_text_lines(folder)) for folder in folders} == {
        f"batch_start={start}": count for start, count in results.collect()
    }


@pytest.mark.parametrize(
    "windows", [SlidingWindows(5000, 2000), SlidingWindows(60_000, 700)]
)
def test_streams_keep_panes_and_not_a_copy_per_window(
    spark, awkward_lab, tmp_path, windows
):
    options = {
        "folder": str(tmp_path),
        "batch_bytes": get_batch_bytes(awkward_lab, "wire_lines", 3),
    }
    means = run_keyed_means(
        *create_wire_event_stream(spark, awkward_lab, **options), windows
    )
    events = valid_events(read_table(spark, awkward_lab, "wire_lines"))
    assert_same_rows(
        means, compute_replay_means(events, windows, ["geo"]).drop("engine_ms")
    )
    assert (
        spark.read.parquet(str(tmp_path / "work" / "carried-0")).count()
        <= events.count()
    )


def test_join_run_follows_its_settings_and_can_be_evaluated_again(
    spark, awkward_lab, tmp_path
):
    settings = {
        "storm.output": str(tmp_path),
        "output.batchsize.kb": 1,
        "flush.rate": 100,
    }
    report = join_run_evaluation(spark, awkward_lab, settings)
    assert_matches_definition(report, awkward_lab, "join_run_evaluation")
    assert (
        max(file.stat().st_size for file in (tmp_path / "text").rglob("part-*")) <= 1024
    )

    # An uncommitted and a cut-off file, both made up.
    (tmp_path / "text" / "_temporary").mkdir()
    (tmp_path / "text" / "_temporary" / "part-0").write_text("999999999999,1\n")
    (tmp_path / "text" / "cut").write_text("999999999999,\n")
    latencies = run_sql_definition(awkward_lab, "incremental_join_job")[
        "latency_ms"
    ].to_pylist()
    assert_same_rows(
        evaluate_join_run(spark, str(tmp_path), [1, 1e-9]),
        [(1.0, len(latencies), max(latencies)), (1e-9, len(latencies), min(latencies))],
    )
    assert spark.read.parquet(str(tmp_path / "merged" / "unreadable")).count() == 1


def test_quantiles_are_of_the_callers_choice(spark, tmp_path):
    lab = write_tables(tmp_path, latency_lines=[(1, 0, str(n)) for n in range(1, 1001)])
    (row,) = latency_file_quantiles(spark, lab, quantiles=[0.999, 0.07]).collect()
    assert (row.p07, row.p99_9) == (70, 999)
    for faulty in ([], [0], [1.5], [float("nan")], ["0.5"]):
        with pytest.raises(ValueError, match="above 0 and up to 1"):
            join_run_evaluation(spark, lab, quantiles=faulty)


@pytest.mark.parametrize("join_job", [windowed_join_job, windowed_join_rolling_job])
def test_thinned_joins_do_not_copy_every_event_per_window(
    spark, tmp_path, monkeypatch, join_job
):
    def counting(windows, rows, time):
        copies = assign(windows, rows, time)
        counts.append(copies.count())
        return copies

    counts, assign = [], SlidingWindows.assign
    monkeypatch.setattr(SlidingWindows, "assign", counting)
    lines = [
        (n, n % 2, n, f'{{"key":"QX","value":1,"ts":{n}}}') for n in range(900, 1100)
    ]
    # The host is made up.
    endpoints = [(n, "a.invalid", n, n, *[None] * 10) for n in range(2)]
    lab = write_tables(tmp_path, wire_lines=lines, endpoints=endpoints)
    pairs = join_job(spark, lab).select("window_start", "max_ts")
    assert_same_rows(pairs, [(start, 1000) for start in range(-6000, 1, 2000)] * 50)
    assert sum(counts) < len(lines)


@pytest.mark.parametrize("join_job", [windowed_join_job, windowed_join_rolling_job])
def test_thinned_joins_pool_the_events_before_a_kept_one(
    spark, tmp_path, monkeypatch, join_job
):
    def counting(cells, by):
        counts.append(cells.count())
        return count_pairs(cells, by)

    counts = []
    monkeypatch.setattr("streamlens.streaming.join_jobs.count_pairs", counting)
    times = [(n, n) for n in range(1, 2000)] + [
        (1000, 1000),
        (1000, 997),
        (2500, 997),
        (2500, 3),
    ]
    lines = [
        (n, n % 2, arrival, f'{{"key":"QX","value":1,"ts":{ts}}}')
        for n, (arrival, ts) in enumerate(times + times[-4:][::-1])
    ]
    # The host is made up.
    endpoints = [(n, "a.invalid", n, n, *[None] * 10) for n in range(2)]
    lab = write_tables(tmp_path, wire_lines=lines, endpoints=endpoints)
    assert_matches_definition(join_job(spark, lab), lab, join_job.__name__)
    assert 0 < sum(counts) < 100
