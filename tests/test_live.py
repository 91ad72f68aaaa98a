"""Tests for live (wall-clock) runs, the maximum-rate search, and the CLI."""

import random
import time

import pytest
import yaml
from pyspark.errors import StreamingQueryException

from streamlens.catalog import get_all_jobs
from streamlens.cli import main
from streamlens.sources.live import read_line_stream
from streamlens.sources.tables import read_table
from streamlens.streaming.load_jobs import live_clock_job, live_latency_probe
from streamlens.streaming.quantile_jobs import latency_feed_quantiles
from streamlens.streaming.runs import stop_after_idle
from streamlens.streaming.settings import LiveSettings, RunSettings
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    read_text_lines,
    write_tables,
)


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr("streamlens.cli.build_session", lambda: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_live_run_uses_wall_clock_timestamps_without_data_loss(spark, awkward_lab):
    start_ms = time.time() * 1000
    results = live_clock_job(spark, awkward_lab).collect()
    event_count = run_sql_definition(awkward_lab, "valid_events").num_rows
    assert sum(row.event_count for row in results) == 2 * event_count
    for row in results:
        assert (
            start_ms
            <= row.ingest_ts
            < row.window_end
            <= row.emit_ts
            <= time.time() * 1000
        )
        assert row.engine_ms == row.emit_ts - row.ingest_ts
    assert len({row.ingest_ts for row in results}) >= 4


def test_live_latency_includes_recorded_delay_but_not_recording_age(spark, tmp_path):
    lines = [
        (n, 1, 1000 * n + 300, f'{{"key":"QX","value":1,"ts":{1000 * n}}}')
        for n in range(99)
    ]
    lab = write_tables(tmp_path, wire_lines=lines, endpoints=[])
    results = live_clock_job(spark, lab, windows=1).collect()
    assert {row.latency_ms - row.engine_ms for row in results} == {300}


def test_live_feed_computes_requested_quantiles(spark, tmp_path):
    (tmp_path / "latency_lines" / "7").mkdir(parents=True)
    (tmp_path / "latency_lines" / "7" / "feed").write_text(
        "".join(f"{n}\n" for n in range(1, 101))
    )
    options = {"live": True, "stop": stop_after_idle(2000), "trigger_ms": 500}
    quantiles_df = latency_feed_quantiles(
        spark, str(tmp_path), quantiles=[0.5, 1], **options
    )
    assert_same_rows(
        quantiles_df.select("run_id", "value_count", "p50", "p100"), [(7, 100, 50, 100)]
    )


def test_live_run_recovers_open_windows_after_restart(spark, awkward_lab, tmp_path):
    live_clock_job(
        spark, awkward_lab, folder=str(tmp_path), stop=lambda progress: bool(progress)
    )
    results = live_clock_job(spark, awkward_lab, folder=str(tmp_path)).collect()
    event_count = run_sql_definition(awkward_lab, "valid_events").num_rows
    assert sum(row.event_count for row in results) == 2 * event_count
    assert len(read_text_lines(tmp_path / "text")) == len(results)


def test_probe_latencies_are_bounded_by_elapsed_time(spark, small_lab, tmp_path):
    start_time = time.time()
    (summary,) = live_latency_probe(
        spark, small_lab, rate=500, folder=str(tmp_path)
    ).collect()
    assert summary.offered_rate == 500
    results_df = spark.read.parquet(str(tmp_path / "results"))
    measured_df = results_df.filter(f"window_start >= {summary.measured_from}")
    assert 100 <= summary.result_count == measured_df.count() < results_df.count()
    assert measured_df.select("window_start").distinct().count() >= 7
    assert (
        0
        < summary.min_ms
        <= summary.p50
        <= summary.max_ms
        < (time.time() - start_time) * 1000
    )


def test_settings_resolve_output_and_flush_interval_and_log_unknown_keys(caplog):
    config = {
        "benchmarking.usecase": "DummyConsumer",
        "benchmarking.style": "topology",
        "flink.output": "/other",
        "storm.output": "/runs/1",
        "output.hdfs.url": "hdfs://a.invalid:9000/",
        "flush.rate": "250",
        "slidingwindow.lenght": 8000,
    }
    settings = RunSettings.of(config)
    assert settings.output == "hdfs://a.invalid:9000/runs/1"
    assert settings.workload.trigger_ms() == 250
    assert (
        settings.ignored == ("slidingwindow.lenght",)
        and "slidingwindow.lenght" in caplog.text
    )
    assert RunSettings.of(
        config | {"benchmarking.style": "microbatch"}
    ).output.endswith("/other")


def test_settings_create_a_source_per_host_and_port():
    settings = LiveSettings.of(
        {
            "benchmarking.usecase": "KeyedWindowedAggregation",
            "spark.window.use": "false",
            "spark.batchtime": "500",
            "datasourcesocket.hosts": ["a.invalid", "b.invalid"],
            "datasourcesocket.ports": ["7100", 7101],
        }
    )
    assert settings.workload.windows().length_ms == 500
    assert settings.sources[1:3] == (
        ("tcp://a.invalid:7101", 1),
        ("tcp://b.invalid:7100", 0),
    )


def test_socket_source_returns_streaming_dataframe(spark):
    # A fake host is safe: Spark connects only when a query starts, and none is started here.
    lines_df = read_line_stream(spark, "tcp://a.invalid:7100")
    assert lines_df.isStreaming and lines_df.dtypes == [("line", "string")]


def test_live_command_joins_two_directory_sources(command_line, tmp_path):
    for side, timestamps in (("left", [1000, 2001]), ("right", [5, 3000])):
        (tmp_path / side).mkdir()
        lines = (f'{{"key":"QX","value":"1","ts":"{ts}"}}\n' for ts in timestamps)
        (tmp_path / side / "lines.txt").write_text("".join(lines))
    settings = {
        "benchmarking.usecase": "WindowedJoin",
        "slidingwindow.length": 1000,
        "slidingwindow.slide": 1000,
        "join.filter.factor": 1000,
        "spark.batchtime": 500,
        "datasource.folders": [str(tmp_path / "left"), str(tmp_path / "right")],
        "spark.output": str(tmp_path / "run"),
    }
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(settings))
    command_line("live", tmp_path / "settings.yaml", "--idle-ms", 1000)
    max_timestamps = sorted(
        line.split(",")[1] for line in read_text_lines(tmp_path / "run" / "text")
    )
    assert max_timestamps == ["1000", "3000", "3000"]


def test_live_command_rejects_invalid_settings(command_line, tmp_path, capsys):
    settings = {"benchmarking.usecase": "WindowedJoin", "datasource.folders": ["lines"]}
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(settings))
    with pytest.raises(SystemExit):
        command_line("live", tmp_path / "settings.yaml")
    assert "WindowedJoin needs window_ms" in capsys.readouterr().err


def test_run_command_writes_the_result(spark, command_line, small_lab, tmp_path):
    command_line("run", "backlog", small_lab, "--output", tmp_path / "out")
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")), small_lab, "backlog"
    )


@pytest.mark.parametrize(
    "name", ["keyed_window_job", "windowed_join_job", "parse_events"]
)
def test_run_command_forwards_strict_mode(command_line, awkward_lab, name):
    with pytest.raises(StreamingQueryException, match="invalid wire line"):
        command_line("run", name, awkward_lab, "--set", "strict=true")


def test_list_command_describes_every_job(command_line, capsys):
    command_line("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)
