"""Tests that jobs expressible in SQL match their reference ``.sql`` definitions."""

import pytest

from streamlens import definitions
from streamlens.catalog import get_all_jobs
from tests.support import assert_matches_definition

JOBS = get_all_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in definitions.names()]


@pytest.mark.parametrize(
    "name", ["throughput_cumulative", "pacing_drift", "windowed_join_job"]
)
def test_matches_sql_definition_without_endpoint_broadcast(
    spark, awkward_lab, monkeypatch, name
):
    monkeypatch.setattr("streamlens.operators.lookup.MAX_BROADCAST_BYTES", 0)
    assert_matches_definition(JOBS[name](spark, awkward_lab), awkward_lab, name)
