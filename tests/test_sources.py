"""Tests for parsers and readers. All malformed lines and files are synthetic."""

import json
import math
import random
import re
import struct
import sys

import numpy as np
import pytest
from pyspark.errors import PySparkException

from streamlens.functions.numbers import format_plain_decimal
from streamlens.plans.load.formats import scan_binary_records
from streamlens.plans.runs.merges import merge_result_files, merge_stat_files
from streamlens.plans.runs.outputs import result_output_audit
from streamlens.session import defaults
from streamlens.sinks.tables import create_local_df
from streamlens.sources.latencies import latencies_of
from streamlens.sources.tables import read_table
from streamlens.sources.wire import parse_wire_lines, valid_events, format_wire_line
from streamlens.streaming.intake_jobs import parse_events
from streamlens.streaming.mean_jobs import binary_window_job
from streamlens.streaming.table_jobs import result_monitor_stream
from tests.support import assert_same_rows, write_tables

JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


class UnquotedNumber(str):
    """Raw text of an unquoted JSON number."""


def reference_parse(line: str) -> tuple:
    decoder = json.JSONDecoder(
        parse_float=UnquotedNumber, parse_int=UnquotedNumber, parse_constant=int
    )
    try:
        record, _ = decoder.raw_decode(line, line.index("{"))
    except ValueError:
        return "no_object", None, None, None
    key, value, ts = (record.get(name) for name in ("key", "value", "ts"))
    if type(key) is not str:
        return "bad_key", None, None, None
    if not (
        isinstance(value, str)
        and re.fullmatch(JSON_NUMBER_PATTERN, value)
        and math.isfinite(float(value))
    ):
        return "bad_value", None, None, None
    if not (isinstance(ts, str) and re.fullmatch("[0-9]{1,15}", ts)):
        return "bad_ts", None, None, None
    return "ok", key, float(value), int(ts)


def write_files(root, files: dict[str, str]) -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)


def test_fuzzed_wire_lines_match_strict_json_parser(spark):
    valid_lines = [
        '{"key":"QX","value":"412","ts":"1709409600250"}',
        ' \0\0{ "key":"NA","value":"52.5","ts": "170940960025012"} ',
        '{"via":{"key":"}","n":[1,2]},"key":"\\u00d6\\"","value":-1.5e3,"ts":17}',
        '{"ts":0,"value":0,"key":"1","key":"true"}',
    ]
    rng, lines = random.Random(3), set()
    while len(lines) < 30_000:
        line = rng.choice(valid_lines)
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(line))
            replacement = rng.choice(
                ["", "", "NaN", "null", *'{}[]""\',:\\ \t\n\0-+.019eEd/٣']
            )
            line = line[:pos] + replacement + line[pos + rng.randrange(3) :]
        lines.add(line)
    parsed_df = parse_wire_lines(create_local_df(spark, zip(lines), "line string"))
    assert_same_rows(
        parsed_df, [(line, *reference_parse(line)) for line in lines], tolerance=0
    )


@pytest.mark.parametrize(
    ("members", "status"),
    [
        ('"key":{"a":1,"a":2},"value":1,"ts":2', "bad_key"),
        (f'"key":"QX","value":1,"ts":2,"deep":{"[" * 1100}{"]" * 1100}', "ok"),
        (f'"key":"QX","value":1,"ts":2,"deep":{"[" * 1100}{"]" * 1099}}}', "no_object"),
        (
            f'"long":{"7" * 1200},"k\\u0065y":"Q\\u0058","value":1.{"0" * 1200},"ts":"2"',
            "ok",
        ),
        ('"key":"QX","value":1,"t\\u0073":-0', "bad_ts"),
    ],
    ids=["repeated name", "deep", "deep and unbalanced", "long numbers", "minus zero"],
)
def test_lines_unsupported_by_spark_json_parser_get_correct_status(
    spark, members, status
):
    lines_df = create_local_df(spark, [(f"pad {{{members}}} pad",)], "line string")
    expected_fields = ("QX", 1.0, 2) if status == "ok" else (None, None, None)
    assert_same_rows(
        parse_wire_lines(lines_df).drop("line"), [(status, *expected_fields)]
    )


def test_wire_line_ids_match_between_streaming_and_batch_reads(spark, tmp_path):
    lines = "".join(f'{{"key":"QX","value":"1","ts":"{n}"}}\n' for n in range(2000))
    write_files(tmp_path, {"wire_lines/1/a": lines, "wire_lines/1/b": lines})
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        streamed_df = parse_events(spark, str(tmp_path)).select("line_id", "ts")
    batch_df = valid_events(read_table(spark, str(tmp_path), "wire_lines"))
    assert_same_rows(streamed_df, batch_df.select("line_id", "ts"))
    assert streamed_df.select("line_id").dropna().distinct().count() == 4000


def test_strict_mode_raises_only_on_invalid_lines(spark):
    valid_line = '{"key":"QX","value":"1","ts":"2"}'
    assert (
        valid_events(
            create_local_df(spark, [(valid_line,)], "line string"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match=r"invalid wire line \(no_object\)"):
        valid_events(
            create_local_df(spark, [(valid_line,), (None,)], "line string"), strict=True
        ).count()
    with pytest.raises(PySparkException, match="not a latency: 5 ms"):
        latencies_of(
            create_local_df(spark, [("5",), ("5 ms",)], "line string"), strict=True
        ).count()


def edge_case_prices() -> list[float]:
    rng = random.Random(5)
    prices = [
        0.0,
        1e7,
        1e15,
        1e22,
        1e23,
        2e23,
        1e-3,
        1e-4,
        5e-324,
        sys.float_info.max,
        0.1 + 0.2,
    ]
    prices += [rng.uniform(-1000, 1000) for _ in range(3000)]
    return prices + [
        round(rng.random(), 3) * 10.0 ** rng.randrange(-20, 15) for _ in range(3000)
    ]


def test_prices_use_shortest_decimal_representation(spark):
    formatted_df = create_local_df(
        spark, zip(edge_case_prices()), "price double"
    ).select(format_plain_decimal("price"))
    assert_same_rows(
        formatted_df,
        [(np.format_float_positional(p, trim="-"),) for p in edge_case_prices()],
    )


def test_wire_lines_round_trip_exactly(spark):
    geos = ["QX", "", "null", 'a"b\\c', "\0\x1f\n\t\x7f", "🌐 ", "{}"]
    events = [
        (geos[n % len(geos)], price, n) for n, price in enumerate(edge_case_prices())
    ]
    events_df = create_local_df(spark, events, "geo string, price double, ts long")
    assert_same_rows(
        valid_events(events_df.select(format_wire_line().alias("line"))),
        events,
        tolerance=0,
    )


def test_binary_files_decode_like_a_binary_column(spark, tmp_path):
    records = [(7, 393, 1704067200000), (-1, -(2**31), 2**63)]
    file = tmp_path / "binary_captures" / "12" / "capture.bin"
    file.parent.mkdir(parents=True)
    file.write_bytes(
        b"".join(struct.pack(">iiQ", *record) for record in records) + b"tail"
    )
    decoded_df = scan_binary_records(spark, str(tmp_path)).drop("capture_id")
    assert_same_rows(
        decoded_df, [(12, 0, 7, 393, 1704067200000), (12, 1, -1, -(2**31), None)]
    )
    means_df = binary_window_job(spark, str(tmp_path)).select("geo_index", "avg_price")
    assert_same_rows(means_df, [(7, 393.0)] * 4)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    content = "".join(f"{n}\n" for n in range(1, 20_001))
    write_files(tmp_path, {"host_lines/a.invalid/vmstat.log": content})
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        lines_df = read_table(spark, str(tmp_path), "host_lines")
        assert_same_rows(lines_df, [("a.invalid", n, str(n)) for n in range(1, 20_001)])


def test_merge_result_files_skips_uncommitted_files(spark, tmp_path):
    files = {
        "7/out/a b+c%/part-0": "(1,2,3)\n\n(4,5,6)\n",
        "7/out/_temporary/0/part-1": "(9,9,9)\n",
        "8/sink.txt_temporary": "(9,9,9)\n",
        "8/sink.txt": "QX,7,2,3.0,4,5",
        "notes/readme": "(9,9,9)\n",
    }
    write_files(tmp_path / "my lab" / "result_lines", files)
    merged_df = merge_result_files(spark, str(tmp_path / "my lab"))
    assert_same_rows(
        merged_df.select("run_id", "file_path", "line_no", "latency_ms"),
        [
            (7, "out/a b+c%/part-0", 1, 1),
            (7, "out/a b+c%/part-0", 3, 4),
            (8, "sink.txt", 1, 7),
        ],
    )


def test_hidden_files_are_merged_and_audited(spark, tmp_path):
    files = {
        "7/out/part-0": "(1,2,3)\n",
        "7/out/_part-0-0.pending": "cut\r\n(4,5,6)",
        "7/out/_temporary/0/part-1": "(9,9,9)\n(9,9,9)\n",
        "7/out/_SUCCESS": "",
        "8/.late [1]/part-0": "(7,8,9)\n",
        "notes/readme": "(9,9,9)\n",
        "9": "(9,9,9)\n",
    }
    write_files(tmp_path / "result_lines", files)
    lab_dir = write_tables(tmp_path, bench_runs=[])
    audit_df = result_output_audit(spark, lab_dir)
    assert_same_rows(
        audit_df.select(audit_df.columns[:5]), [(7, 2, 2, 2, 1), (8, 1, 0, 1, 0)]
    )
    merged_df = merge_result_files(spark, lab_dir, str(tmp_path / "merged"))
    assert_same_rows(
        merged_df.select("file_path", "line_no", "latency_ms"),
        [
            ("out/part-0", 1, 1),
            ("out/_part-0-0.pending", 2, 4),
            (".late [1]/part-0", 1, 7),
        ],
    )
    assert (tmp_path / "merged" / "strays.txt").read_text() == "9\nnotes\n"


def test_parsing_two_field_result_lines_is_opt_in(spark, tmp_path):
    write_files(tmp_path, {"result_lines/1/part-0": "250,1000\n(1,2,3)\n"})
    for with_pairs, expected_layouts in (
        (False, ["join"]),
        (True, ["join", "join_csv"]),
    ):
        merged_df = merge_result_files(spark, str(tmp_path), with_pairs=with_pairs)
        assert_same_rows(merged_df.select("layout"), zip(expected_layouts))


def test_run_host_and_metric_are_parsed_from_series_path(spark, tmp_path):
    write_files(
        tmp_path, {"stat_lines/7/a.invalid/sent.csv": "second,count\n5,8\n5,9\n"}
    )
    assert_same_rows(
        merge_stat_files(spark, str(tmp_path)), [(7, "a.invalid", 5, None, 9, None)]
    )


def test_result_monitor_processes_new_files_incrementally(spark, tmp_path):
    def run_monitor(new_files):
        write_files(tmp_path / "result_lines", new_files)
        return result_monitor_stream(spark, str(tmp_path), folder=str(tmp_path / "run"))

    initial_df = run_monitor({"1/a": "(10,100,0)\n", "1/b_temporary": "(30,200,0)\n"})
    assert_same_rows(initial_df, [(1, 1, 10.0, 10, 110, 10)])
    updated_df = run_monitor({"1/b": "(30,200,0)\n", "2/deep/c": "(5,1,0)\ncut"})
    assert_same_rows(updated_df, [(1, 2, 20.0, 30, 230, 30), (2, 1, 5.0, 5, 6, 5)])
