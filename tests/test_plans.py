"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from streamlens.catalog import get_all_jobs
from streamlens.session import defaults
from streamlens.sources.results import RESULT_LAYOUTS, read_results
from streamlens.sources.tables import read_table
from streamlens.sources.wire import valid_events

JOBS = get_all_jobs()


def get_final_plan(df) -> str:
    df.collect()
    full_metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
    with defaults(df.sparkSession, full_metadata_conf), redirect_stdout(
        StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def test_window_means_prune_columns_and_aggregate_before_explode(spark, small_lab):
    plan = get_final_plan(JOBS["keyed_window_avg"](spark, small_lab))
    assert (
        "ReadSchema: struct<geo:string,price:double,ts:bigint,ingest_ts:bigint>" in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(geo\)", plan)
    assert "Sort" not in plan
    assert plan.index("Generate") < plan.rindex("partial_sum")


def test_filters_do_not_reparse_lines(spark, small_lab):
    events_df = valid_events(read_table(spark, small_lab, "wire_lines")).where(
        "price > 5 AND ts > 0"
    )
    assert get_final_plan(events_df).count("from_json") == 1
    results_df = read_results(spark, small_lab).where("latency_ms > 0 AND emit_ts > 0")
    assert get_final_plan(results_df).count("RLIKE") == len(RESULT_LAYOUTS)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("backlog", "ad_events"),
        ("long_window_avg", "ad_events"),
        ("window_clock_drift", "ad_events"),
        ("window_hot_keys", "ad_events"),
        ("join_selectivity", "ad_events"),
        ("join_sample_bias", "ad_events"),
        ("run_latency_report", "result_lines"),
        ("latency_breakdown", "result_lines"),
        ("latency_histogram", "result_lines"),
        ("latency_trend", "result_lines"),
    ],
)
def test_large_table_is_scanned_once_and_stays_in_the_jvm(
    spark, small_lab, name, table
):
    plan = get_final_plan(JOBS[name](spark, small_lab))
    assert plan.count(f"{table}.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_hot_keys_are_limited_before_the_shuffle(spark, small_lab):
    plan = get_final_plan(JOBS["window_hot_keys"](spark, small_lab))
    assert re.search("WindowGroupLimit.*Partial", plan)
