import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from streamlens.session import build_session
from streamlens.sources.tables import SCHEMAS
from tests.awkward_lab import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # A zone with a half-hour offset exposes any result that depends on the session's time zone.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_lab(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_lab(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_lab(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="module")
def ahead(request):
    """Submit ``check(**params)`` for all selected cases of a test and wait for the current one.

    Jobs on small tables are dominated by Spark's planning and scheduling overhead, so several can
    run concurrently.
    """
    futures = {}
    pool = ThreadPoolExecutor(4)

    def run_check(test_case: pytest.Function, check) -> None:
        for item in request.session.items:
            if item.function is test_case.function and item not in futures:
                futures[item] = pool.submit(check, **item.callspec.params)
        futures[test_case].result()

    yield run_check
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["small_lab", "awkward_lab"])
def lab(request) -> str:
    """Return the data directory, parametrized over the recorded and edge-case datasets."""
    return request.getfixturevalue(request.param)
