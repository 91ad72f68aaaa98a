"""Test that streaming job output is unaffected by batching, restarts and crashes."""

import os
import random
import time
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streamlens.catalog import get_all_jobs
from streamlens.session import defaults
from streamlens.sinks.tables import BatchTable, CompactedTable
from streamlens.sinks.text import TextSink
from tests.awkward_lab import BOUNDARY_MS, generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_batch_bytes,
    read_text_lines,
    write_rows,
    write_tables,
)

JOBS = get_all_jobs()
MONTH_SECONDS = 30 * 86_400

REPLAY_JOBS = {
    "keyed_window_job": "wire_lines",
    "keyed_batch_job": "wire_lines",
    "global_window_job": "wire_lines",
    "incremental_window_job": "wire_lines",
    "windowed_join_job": "wire_lines",
    "windowed_join_rolling_job": "wire_lines",
    "incremental_join_job": "wire_lines",
    "configured_jobs": "wire_lines",
    "binary_window_job": "binary_captures",
    "window_rollup_stream": "ad_events",
    "single_join_stream": "join_legs",
}
STREAMING_JOBS = {
    "parse_events": "wire_lines",
    "drain_job": "wire_lines",
    "intake_sessions_stream": "wire_lines",
    "running_quantiles_stream": "latency_lines",
    "throughput_per_second": "ad_events",
    "event_time_window_stream": "ad_events",
    "latest_event_upsert": "ad_events",
    "resend_dedup_stream": "ad_events",
    "result_monitor_stream": "result_lines",
}
# Each job's secondary output table and the SQL definition that it must match.
SIDE_TABLES = {
    "window_rollup_stream": ("keyed", "keyed_window_avg"),
    "single_join_stream": ("matches", "single_join"),
}


def crash_after(monkeypatch, owner: type, method: str, call: int) -> None:
    """Patch ``method`` to raise once, after its ``call``-th invocation completes."""
    original, results = getattr(owner, method), []

    def failing_wrapper(*args):
        results.append(original(*args))
        if len(results) == call:
            raise RuntimeError("made-up crash")
        return results[-1]

    monkeypatch.setattr(owner, method, failing_wrapper)


@pytest.mark.parametrize(
    "name",
    [
        "incremental_window_job",
        "windowed_join_job",
        "keyed_window_job",
        "single_join_stream",
    ],
)
def test_nearly_sorted_files_are_replayed_without_sorting(
    spark, tmp_path, ahead, request, name
):
    def check(name):
        table = REPLAY_JOBS[name]
        lab = tmp_path / name
        tables = generate_edge_case_tables()
        write_tables(lab, endpoints=tables["endpoints"])
        rng = random.Random(name)
        ts_idx = 2 if table == "wire_lines" else 3
        ingest_times = count(BOUNDARY_MS, 300)
        rows = [
            (*row[:ts_idx], next(ingest_times), *row[ts_idx + 1 :])
            for row in tables[table]
        ]
        rows.sort(key=lambda row: row[ts_idx] + rng.randrange(20_000))
        for file_idx, start in enumerate(range(0, len(rows), 80)):
            file = lab / f"{table}.parquet" / f"{rng.random()}.parquet"
            write_rows(file, table, rows[start : start + 80])
            os.utime(file, (BOUNDARY_MS // 1000 + file_idx // 2,) * 2)

        batch_bytes = sum(path.stat().st_size for path in file.parent.iterdir()) // 3
        options = {"folder": str(lab / "run"), "batch_bytes": batch_bytes}
        JOBS[name](spark, str(lab), folder=str(lab / "whole"), batch_bytes=batch_bytes)
        batch_count = len(
            list((lab / "whole" / "checkpoint" / "commits").glob("[0-9]*"))
        )
        partial_count = JOBS[name](
            spark, str(lab), max_steps=batch_count - 1, **options
        ).count()
        final_df = JOBS[name](spark, str(lab), **options)
        assert_matches_definition(final_df, lab, name)
        assert final_df.count() / 2 < partial_count < final_df.count()
        assert not (lab / "run" / "replay" / "sorted").exists()

    ahead(request.node, check)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_new_files_are_processed_exactly_once_regardless_of_age(
    spark, tmp_path, ahead, request, name
):
    def check(name):
        table, lab = STREAMING_JOBS[name], tmp_path / name
        rows = generate_edge_case_tables()[table]
        random.Random(name).shuffle(rows)
        for file_indices in ([0, 1], [2], []):
            for file_idx in file_indices:
                file = lab / f"{table}.parquet" / f"{file_idx}.parquet"
                write_rows(file, table, rows[file_idx::3])
                os.utime(file, (time.time() - file_idx * MONTH_SECONDS,) * 2)
            result = JOBS[name](spark, str(lab), folder=str(lab / "run"), batch_bytes=1)
            assert_matches_definition(result, lab, name)

    ahead(request.node, check)


@pytest.mark.parametrize(
    ("name", "owner", "method"),
    [
        ("incremental_window_job", TextSink, "write"),
        ("windowed_join_rolling_job", TextSink, "write"),
        ("single_join_stream", BatchTable, "append"),
    ],
)
def test_replay_recovers_from_crash(
    spark, awkward_lab, tmp_path, monkeypatch, name, owner, method
):
    options = {
        "folder": str(tmp_path),
        "batch_bytes": get_batch_bytes(awkward_lab, REPLAY_JOBS[name], 2),
    }
    crash_after(monkeypatch, owner, method, call=2)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        JOBS[name](spark, awkward_lab, **options)

    result = JOBS[name](spark, awkward_lab, **options)
    assert_matches_definition(result, awkward_lab, name)
    if owner is TextSink:
        assert len(read_text_lines(tmp_path / "text")) == result.count()


@pytest.mark.parametrize(
    ("name", "method"),
    [("throughput_per_second", "add"), ("resend_dedup_stream", "_write")],
)
def test_batch_retry_is_idempotent(spark, tmp_path, monkeypatch, name, method):
    rows = generate_edge_case_tables()["ad_events"]
    for file_idx in range(2):
        write_rows(
            tmp_path / "ad_events.parquet" / f"{file_idx}.parquet",
            "ad_events",
            rows[file_idx::2],
        )
    options = {"folder": str(tmp_path / "run"), "batch_bytes": 1}
    crash_after(monkeypatch, CompactedTable, method, call=2)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        JOBS[name](spark, str(tmp_path), **options)

    assert_matches_definition(
        JOBS[name](spark, str(tmp_path), **options), tmp_path, name
    )


def test_late_record_merges_two_sessions(spark, tmp_path):
    def append_and_sessionize(file, *ingest_times):
        rows = [(0, 1, ingest_ts, None) for ingest_ts in ingest_times]
        write_rows(tmp_path / "wire_lines.parquet" / file, "wire_lines", rows)
        return JOBS["intake_sessions_stream"](
            spark, str(tmp_path), folder=str(tmp_path / "run")
        )

    assert_same_rows(
        append_and_sessionize("a", 0, 12_000),
        [(1, 0, 0, 1, None), (1, 12_000, 12_000, 1, 12_000)],
    )
    merged_sessions = [(1, 0, 12_000, 3, None), (1, 100_000, 100_000, 1, 88_000)]
    assert_same_rows(append_and_sessionize("b", 6000, 100_000), merged_sessions)


@pytest.mark.parametrize("batch_bytes", [None, 1000])
def test_replay_rejects_input_appended_after_start(spark, tmp_path, batch_bytes):
    def append_and_replay(file):
        line = '{"key":"QX","value":"1","ts":"2"}'
        write_rows(
            tmp_path / "wire_lines.parquet" / file, "wire_lines", [(0, 1, 5, line)]
        )
        options = {"folder": str(tmp_path / "run"), "batch_bytes": batch_bytes}
        return JOBS["keyed_batch_job"](spark, str(tmp_path), **options)

    assert append_and_replay("a").count() == 1
    with pytest.raises(ValueError, match="has changed since its replay began"):
        append_and_replay("b")


@pytest.mark.parametrize("name", ["resend_dedup_stream", "throughput_per_second"])
def test_upsert_write_amplification_is_bounded(
    spark, data_root, tmp_path, monkeypatch, name
):
    events = pq.read_table(data_root / "sf0.01" / "ad_events.parquet").sort_by(
        "ingest_ts"
    )
    (tmp_path / "ad_events.parquet").mkdir()
    rows_per_file = len(events) // 12 + 1
    for file_idx in range(12):
        file = tmp_path / "ad_events.parquet" / f"{file_idx}.parquet"
        pq.write_table(events.slice(file_idx * rows_per_file, rows_per_file), file)

    original_write = CompactedTable._write
    row_counts = []

    def count_and_write(table, df, *batches):
        row_counts.append(df.count())
        return original_write(table, df, *batches)

    monkeypatch.setattr(CompactedTable, "_write", count_and_write)
    result = JOBS[name](
        spark, str(tmp_path), folder=str(tmp_path / "run"), batch_bytes=1
    )
    assert_matches_definition(result, tmp_path, name)
    assert len(row_counts) > 12 and sum(row_counts) < 2.5 * 12 * row_counts[0]
    assert len(list((tmp_path / "run" / "table").glob("batches-*"))) < 6


def test_resumed_replay_emits_pending_final_windows(spark, awkward_lab, tmp_path):
    # Disable the no-data micro-batch to simulate a crash right after the last input is ingested.
    with defaults(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        assert JOBS["latency_feed_quantiles"](
            spark, awkward_lab, folder=str(tmp_path)
        ).isEmpty()
    uninterrupted_df = JOBS["latency_feed_quantiles"](spark, awkward_lab)
    for _ in range(2):
        resumed_df = JOBS["latency_feed_quantiles"](
            spark, awkward_lab, folder=str(tmp_path)
        )
        assert_same_rows(resumed_df, uninterrupted_df)


@pytest.mark.parametrize(
    "name", ["incremental_window_job", "windowed_join_job", "single_join_stream"]
)
def test_rerunning_completed_replay_is_idempotent(
    spark, awkward_lab, tmp_path, ahead, request, name
):
    def check(name):
        for _ in range(2):
            result = JOBS[name](spark, awkward_lab, folder=str(tmp_path / name))
        assert_matches_definition(result, awkward_lab, name)

    ahead(request.node, check)


def test_completed_replay_leaves_empty_join_state(spark, awkward_lab, tmp_path):
    JOBS["single_join_stream"](spark, awkward_lab, folder=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "work" / "carried-0")).isEmpty()


def test_run_rejects_directory_with_unrelated_files(spark, awkward_lab, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="neither empty nor"):
        JOBS["keyed_window_job"](spark, awkward_lab, folder=str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
