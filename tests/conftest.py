"""Shared fixtures for local Spark sessions and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from placekit.session import BROADCAST_THRESHOLD_KEY, MAX_TASK_ROWS_KEY, build_session
from placekit.sources.schemas import SCHEMAS
from tests.awkward import write_tables
from tests.support import QUERIES, CollectedFrame, Data


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return Data(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return Data(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """Sample tables with nulls, duplicate rows and duplicate keys; absent in some environments."""
    return Data(data_root / "odd")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, small.folder)
    return Data(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, small.folder, empty=list(SCHEMAS))
    return Data(data_dir)


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session that forces large-data code paths (salted joins, split groups) on small inputs."""
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, "0")
    session.conf.set(MAX_TASK_ROWS_KEY, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(request):
    """Run the module's selected cases concurrently and yield their futures, keyed by case.

    Each case is a (query, data, session) tuple of names. Planning dominates query time on small
    tables, so running them concurrently saves most of the runtime.
    """

    def run_query(query_name, data, session):
        df = QUERIES[query_name](session, data.folder)
        return CollectedFrame(
            df.columns, df.collect(), [dtype for _, dtype in df.dtypes]
        )

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], *map(request.getfixturevalue, case[1:]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
