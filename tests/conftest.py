"""Shared fixtures: a local Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktide.session import build_session
from tests import odd_feeds
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with build_session("tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables():
    return odd_feeds.make_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(odd_tables, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in odd_tables}
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def started_cases(spark):
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_cases):
    """Run ``check(session, **parameters)`` concurrently with the test's other parametrized cases.

    Small Spark jobs spend most of their time waiting, so running them concurrently saves many
    minutes. Each case gets its own session.
    """
    pool, futures = started_cases

    def run(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(
                        check, spark.newSession(), **case.callspec.params
                    )
        futures[request.node].result()

    return run
