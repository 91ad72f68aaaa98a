"""Tests for load generation: round-robin keys, deterministic uniform prices, and pacing."""

from collections import Counter, defaultdict
from statistics import correlation, fmean

import pytest

from streamlens.plans.load import keys
from streamlens.plans.load.events import generate_events, planned_load
from streamlens.plans.load.formats import encode_events
from streamlens.plans.load.pacing import generate_spike_timestamps
from streamlens.sources.tables import read_table
from streamlens.streaming.load_jobs import generated_load_job
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    query,
    to_sorted_rows,
    read_text_lines,
)


def test_keys_are_assigned_round_robin(spark, lab):
    geos = query(lab, "SELECT geo FROM geo_codes ORDER BY geo_index")["geo"].to_pylist()
    plans = to_sorted_rows(
        query(lab, "SELECT endpoint_id, profile, planned_count FROM endpoints")
    )
    expected = [
        (endpoint, seq, geos[seq % (100 if profile == "float" else len(geos))])
        for endpoint, profile, count in plans
        for seq in range(count)
    ]
    assert_same_rows(generate_events(spark, lab).drop("price"), expected)


@pytest.mark.parametrize(
    ("profile", "low", "high"), [("float", 5, 100.01), ("integer", 0, 1000)]
)
def test_prices_are_uniform_and_uncorrelated(spark, data_root, profile, low, high):
    lab = str(data_root / "sf0.01")
    events_df = generate_events(spark, lab).join(
        read_table(spark, lab, "endpoints"), "endpoint_id"
    )
    rows = (
        events_df.filter(events_df.profile == profile)
        .orderBy("endpoint_id", "seq")
        .collect()
    )
    prices = [row.price for row in rows]
    bin_counts = Counter((price - low) * 10 // (high - low) for price in prices)
    assert sorted(bin_counts) == list(range(10))
    assert all(abs(count / len(prices) - 0.1) < 0.015 for count in bin_counts.values())
    assert abs(correlation(prices[1:], prices[:-1])) < 0.04
    assert all(price.is_integer() for price in prices) == (profile == "integer")


def test_generated_load_is_independent_of_partitioning(spark, awkward_lab, monkeypatch):
    expected = to_sorted_rows(generate_events(spark, awkward_lab))
    monkeypatch.setattr("streamlens.operators.fanout.ROWS_PER_TASK", 150)
    monkeypatch.setattr("streamlens.operators.lookup.MAX_BROADCAST_BYTES", 0)
    assert to_sorted_rows(generate_events(spark, awkward_lab)) == expected


def test_spike_timestamps_can_be_generated_from_any_offset(spark, awkward_lab):
    events_df = generate_spike_timestamps(
        read_table(spark, awkward_lab, "endpoints"), piece_events=7
    )
    timestamps_df = events_df.select("endpoint_id", "seq", "ts", "in_spike")
    assert_matches_definition(timestamps_df, awkward_lab, "spiky_events")


def test_planned_load_combines_key_slices_pacing_and_spikes(spark, lab):
    slices = defaultdict(dict)
    for endpoint, geo, index, _ in to_sorted_rows(run_sql_definition(lab, "key_slice")):
        slices[endpoint][index] = geo
    spike_sql = (
        "SELECT endpoint_id FROM endpoints WHERE spike_interval * spike_magnitude <> 0"
    )
    spike_endpoints = to_sorted_rows(query(lab, spike_sql))
    steady_events = [
        row
        for row in to_sorted_rows(run_sql_definition(lab, "paced_events"))
        if row[:1] not in spike_endpoints
    ]
    all_events = [(*row, False) for row in steady_events] + to_sorted_rows(
        run_sql_definition(lab, "spiky_events")
    )
    expected = [
        (endpoint, seq, slices[endpoint][seq % len(slices[endpoint])], ts, in_spike)
        for endpoint, seq, ts, in_spike in all_events
        if slices[endpoint]
    ]
    assert_same_rows(planned_load(spark, lab).drop("price"), expected)


def test_invalid_key_fractions_are_reported(spark, awkward_lab, tmp_path):
    slices_df = keys.key_slice(spark, awkward_lab, str(tmp_path))
    valid_ids = {row.endpoint_id for row in slices_df.collect()}
    rejected_rows = spark.read.csv(str(tmp_path / "rejected"), header=True).collect()
    all_ids = query(awkward_lab, "SELECT endpoint_id FROM endpoints")[
        "endpoint_id"
    ].to_pylist()
    assert {int(row.endpoint_id) for row in rejected_rows} == set(all_ids) - valid_ids
    assert len({row.reason for row in rejected_rows}) == 2


def test_encoded_lines_are_written_as_text(spark, awkward_lab, tmp_path):
    encoded_df = encode_events(spark, awkward_lab, str(tmp_path))
    assert read_text_lines(tmp_path / "lines") == sorted(
        row.line for row in encoded_df.collect()
    )


def test_generated_load_job_computes_window_means(spark, lab, tmp_path):
    payloads = {row[:2]: row[2:] for row in to_sorted_rows(generate_events(spark, lab))}
    window_events = defaultdict(list)
    for endpoint, seq, ts in to_sorted_rows(run_sql_definition(lab, "paced_events")):
        geo, price = payloads[endpoint, seq]
        for offset in range(4):
            window_events[(ts // 2000 - offset) * 2000, geo].append((ts, price))
    expected = []
    for (start, geo), events in window_events.items():
        timestamps, prices = zip(*events)
        max_ts = max(timestamps)
        expected.append(
            (start, geo, fmean(prices), len(events), max_ts, start + 8250 - max_ts)
        )

    assert_same_rows(generated_load_job(spark, lab, str(tmp_path)), expected)
    assert len(read_text_lines(tmp_path / "text")) == len(expected)
