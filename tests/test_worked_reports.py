"""Tests against hand-computed reports for a synthetic dataset of seven events and five runs."""

import pytest

from streamlens.catalog import get_all_jobs
from tests.support import assert_same_rows, write_tables

JOIN, MICRO = "WindowedJoin", "microbatch"


def number_lines(*key_values, lines: list[str]) -> list[tuple]:
    return [(*key_values, line_no, line) for line_no, line in enumerate(lines, 1)]


TABLES = {
    # The second endpoint's clock is 600 ms ahead, and one of its events has a null event time.
    "ad_events": [
        (1, 1, 0, "AF", 1.0, 1000, 1200),
        (2, 1, 1, "AF", 1.0, 1500, 3100),
        (3, 1, 2, "AF", 1.0, 2000, 4500),
        (4, 1, 3, "AF", 1.0, 4000, 4600),
        (5, 1, 4, "AX", 1.0, 5000, 5050),
        (6, 2, 0, "AF", 1.0, 3500, 2900),
        (7, 2, 1, "AF", 1.0, None, 3000),
    ],
    "endpoints": [
        (1, "a", 7000, 0, "integer", 0.5, 5, 1, 1, 2, 2, 2, None, 0),
        (2, "a", 7001, 1, "integer", -0.75, 2, 1, 1, None, None, None, None, 0),
    ],
    "geo_codes": [("AF", 0), ("AX", 1), ("AL", 2), ("DZ", 3)],
    "bench_runs": [
        (1, MICRO, JOIN, 8000, 2000, 1, ["w"], 100, 0, 6000, None),
        (2, MICRO, JOIN, 8000, 2000, 1, ["w"], 100, 10_000, 16_000, None),
        (3, "topology", JOIN, 8000, 2000, 1, None, 100, 20_000, 26_000, None),
        (4, MICRO, JOIN, 8000, 2000, 2, [], 300, 30_000, 36_000, None),
        (5, MICRO, JOIN, 8000, 2000, 1, ["w"], 900, 40_000, None, None),
    ],
    "stat_lines": [
        *number_lines(1, "a", "sent", 1, lines=["0,99", "5,99"]),
        *number_lines(1, "a", "sent", 2, lines=["0,10", "1,20", "2,5", "2,30", "3,"]),
        *number_lines(1, "b", "sent", 1, lines=["0,40"]),
        *number_lines(1, "a", "created", 1, lines=["0,110"]),
        *number_lines(1, "a", "queued", 1, lines=["1,10000"]),
        *number_lines(2, "a", "queued", 1, lines=["12,50000", "11,10001"]),
        *number_lines(4, "a", "queued", 1, lines=["31,0"]),
        *number_lines(5, "a", "queued", 1, lines=["41,1"]),
        *number_lines(5, "a", "sent", 1, lines=["41,7"]),
    ],
    "result_lines": [
        *number_lines(
            1, "a", lines=["(AF,900,10.0,1,100,150)", "(AF,200,20.0,3,1800,1900)"]
        ),
        *number_lines(1, "b", lines=["(AX,300,40.0,4,4700,4800)", "(AF,1"]),
        *number_lines(1, "c", lines=["(AX,300,40.0,4,4700,4800)"]),
        *number_lines(1, "_temporary/d", lines=["(AF,5,1.0,1,2500,2500)"]),
        *number_lines(2, "a", lines=["(300,11000,11000)", "(500,12000,12000)"]),
        *number_lines(3, "a", lines=["AF,100,21000,NaN,0,0"]),
    ],
    "host_lines": number_lines(
        "w",
        lines=[
            "1 0 0 500 0 0 0 0 0 3 0 0 30 10 58 2 0 01-01-1970 00:00:01",
            "1 0 0 400 0 0 0 0 0 4 0 0 50 10 36 4 0 01-01-1970 00:00:05",
            "1 0 0 100 0 0 0 0 0 9 0 0 90 10 0 0 0 01-01-1970 00:00:06",
        ],
    ),
}

EXPECTED = {
    "backlog": [
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 1),
        (1, 4, 0),
        (1, 5, 0),
        (2, 2, -1),
        (2, 3, 0),
    ],
    "throughput_cumulative": [
        (1, "producer", 1, 0, 0),
        (1, "producer", 2, 2, 2),
        (1, "producer", 5, 4, 1),
        (1, "consumer", 1, 0, 0),
        (1, "consumer", 4, 2, 0),
        (1, "consumer", 5, 4, 1),
        (2, "producer", 3, 0, 0),
        (2, "consumer", 2, 0, 0),
    ],
    "throughput_summary": [
        (1, "producer", "a", 5, 4, 1),
        (1, "consumer", "a", 5, 3, 1),
        (2, "producer", "a", 1, 0, None),
        (2, "consumer", "a", 2, 0, None),
    ],
    "spike_recovery": [
        (1, 0, 2, 1000, 1500, 1600, 2500),
        (1, 1, 1, 5000, 5000, 50, None),
    ],
    "event_disorder": [(1, 5, 2, 0, 0, 700.0, 2000), (2, 1, 0, 0, 0, 0.0, 0)],
    "lateness_curve": [(0, 4, 2, 1 / 3), (2, 2, 0, 0.0)],
    "join_full_latency": [
        (-4000, 2, 750, 750.0, 750, 750, 750),
        (-2000, 4, 2250, 2625.0, 2750, 2750, 2750),
        (0, 4, 4250, 4625.0, 4750, 4750, 4750),
        (2000, 3, 6250, 19_750 / 3, 6750, 6750, 6750),
    ],
    "key_slice_overlap": [(1, 2, 2, 3, 1, 1 / 6)],
    "sender_clock_skew": [("a", 6, 1, 600, 1325.0, 800, 3100)],
    "run_sustainability": [
        (1, 110, 100, 60.0, 10_000, True, None),
        (2, None, None, None, 50_000, False, 11),
        (3, None, None, None, None, None, None),
        (4, None, None, None, 0, True, None),
        (5, None, 7, 7.0, 1, True, None),
    ],
    "sustainable_throughput": [
        (MICRO, JOIN, 1, 2, 1, 100, 100, 1.0),
        (MICRO, JOIN, 2, 1, 1, 300, None, 3.0),
    ],
    "run_resource_use": [(1, "w", 2, 50.0, 60, 3.0, 400, 7), (2, "w", 0, *[None] * 5)],
    "engine_cpu_cost": [(MICRO, JOIN, 1, 100, 3.0, 30_000.0)],
    "engine_comparison": [
        (JOIN, 1, 100, MICRO, 2, 6, 2500 / 6, 300, 900, 900, 2),
        (JOIN, 1, 100, "topology", 1, 1, 100.0, 100, 100, 100, 1),
    ],
    "run_regression_check": [(2, 1, 300, 300, 0.25)],
    "warmup_cutoff": [
        (1, 300, 2, 1, 3, 800 / 3),
        (2, 500, 11, 0, 2, 400.0),
        (3, 100, 21, 0, 1, 100.0),
    ],
    "result_output_audit": [
        (1, 3, 1, 4, 1, 1, 3000),
        (2, 1, 0, 2, 0, 0, 1200),
        (3, 1, 0, 1, 0, 0, None),
        (4, 0, 0, 0, 0, 0, None),
        (5, 0, 0, 0, 0, 0, None),
    ],
    "merge_partial_avgs": [
        (1, "geo", "AF", 2, 4, 17.5, 1800, 1900),
        (1, "geo", "AX", 2, 8, 40.0, 4700, 4800),
        (1, "run", "", 4, 12, 32.5, 4700, 4800),
    ],
    "missed_slides": [(1, MICRO, 2000, 4000, 30), (5, MICRO, 40_000, 42_000, 7)],
}


@pytest.fixture(scope="module")
def worked_lab(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, worked_lab, ahead, request, name):
    def check_report(name):
        assert_same_rows(get_all_jobs()[name](spark, worked_lab), EXPECTED[name])

    ahead(request.node, check_report)
