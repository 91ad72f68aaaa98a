"""Tests against hand-computed results for six events in 8-second windows with a 4-second slide.

The fourth event's event time and ingestion time fall on opposite sides of a slide boundary, so it
catches windowing on the wrong timestamp.
"""

import json

import pytest

from streamlens.operators.window_joins import PairSampling
from streamlens.operators.windows import SlidingWindows
from streamlens.streaming.closed_windows import create_wire_event_stream
from streamlens.streaming.join_jobs import run_incremental_join, run_windowed_join
from streamlens.streaming.mean_jobs import run_incremental_means, run_keyed_means
from tests.support import assert_same_rows, write_tables

WINDOWS = SlidingWindows(8000, 4000)

# geo, price, ts, ingest_ts
LEFT = [
    ("AF", 10, 1000, 1100),
    ("AX", 40, 2000, 2100),
    ("AF", 20, 3000, 3500),
    ("AF", 30, 3900, 4200),
    ("AX", 60, 9000, 9100),
    ("AF", 50, 17000, 17100),
]
RIGHT = [("AL", 5, 2000, 2050), ("AF", 20, 3500, 3600), ("AX", 60, 10000, 10050)]


@pytest.fixture
def replay(spark, tmp_path):
    def create_replay(*events_by_endpoint):
        lines = [
            (
                ts,
                endpoint_id,
                ingest_ts,
                json.dumps({"key": geo, "value": price, "ts": ts}),
            )
            for endpoint_id, events in enumerate(events_by_endpoint)
            for geo, price, ts, ingest_ts in events
        ]
        if not (tmp_path / "run").exists():
            write_tables(tmp_path, wire_lines=lines)
        run, events_df = create_wire_event_stream(
            spark, str(tmp_path), folder=str(tmp_path / "run")
        )
        return run, events_df.withColumn("is_left", events_df.endpoint_id == 0)

    return create_replay


def test_keyed_means(replay):
    assert_same_rows(
        run_keyed_means(*replay(LEFT), WINDOWS).drop("window_end"),
        [
            (-4000, "AF", 15.0, 2, 3000, 3500, 1250),
            (-4000, "AX", 40.0, 1, 2000, 2100, 2250),
            (0, "AF", 20.0, 3, 3900, 4200, 4350),
            (0, "AX", 40.0, 1, 2000, 2100, 6250),
            (4000, "AF", 30.0, 1, 3900, 4200, 8350),
            (4000, "AX", 60.0, 1, 9000, 9100, 3250),
            (8000, "AX", 60.0, 1, 9000, 9100, 7250),
            (12000, "AF", 50.0, 1, 17000, 17100, 3250),
            (16000, "AF", 50.0, 1, 17000, 17100, 7250),
        ],
    )


def test_incremental_means_keep_emitting_rows_for_idle_geo(replay):
    means_df = run_incremental_means(*replay(LEFT), WINDOWS)
    assert_same_rows(
        means_df.filter(means_df.geo == "AX").drop("geo", "latency_ms"),
        [
            (4000, 40.0, 1, 2000, 3500),
            (8000, 40.0, 1, 2000, 4200),
            (12000, 60.0, 1, 9000, 9100),
            (16000, 60.0, 1, 9000, 0),
            (20000, None, 0, 9000, 17100),
            (24000, None, 0, 9000, 0),
        ],
    )


def test_windowed_join_emits_each_pair_once_per_shared_window(replay):
    assert_same_rows(
        run_windowed_join(*replay(LEFT, RIGHT), WINDOWS, PairSampling(factor=1)).drop(
            "latency_ms"
        ),
        [
            *[(-4000, "AF", 3500, 3600)] * 2,
            *[(0, "AF", 3500, 3600)] * 2,
            (0, "AF", 3900, 4200),
            (4000, "AX", 10000, 10050),
            (8000, "AX", 10000, 10050),
        ],
    )


def test_incremental_join_emits_each_pair_once(replay):
    assert_same_rows(
        run_incremental_join(*replay(LEFT, RIGHT), WINDOWS),
        [(4000, "AF", 20.0, 3500, 750), (12000, "AX", 60.0, 10000, 2250)],
    )


def test_resuming_run_with_different_windows_raises(replay):
    run_keyed_means(*replay(LEFT), WINDOWS)
    with pytest.raises(ValueError, match="other settings"):
        run_keyed_means(*replay(LEFT), SlidingWindows(8000, 2000))
