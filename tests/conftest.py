"""Shared fixtures for the Spark session, test tables and running end-to-end queries in parallel."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from shelfcast.session import build_session
from shelfcast.sources.tables import load_raw
from tests.odd_tables import write_edge_case_tables
from tests.support import EDGE_CASES, data_folder

PARALLEL_QUERIES = 5
# Generated code is too short-lived in tests to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "result_of(query, tables): what the result fixture holds"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_raw(spark, odd_folder):
    return load_raw(spark, odd_folder)


@pytest.fixture(scope="module")
def running_queries(request, spark, odd_folder):
    """Submit the ``result_of`` queries of the module's selected tests to a thread pool."""
    tests = (test for test in request.session.items if test.module is request.module)
    cases = dict.fromkeys(
        mark.args for test in tests for mark in test.iter_markers("result_of")
    )

    def run_query(query, dataset: str) -> pa.Table:
        return query(
            spark, odd_folder if dataset == EDGE_CASES else data_folder(dataset)
        ).toArrow()

    pool = ThreadPoolExecutor(PARALLEL_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> pa.Table:
    """Return the result of the query in the test's ``result_of`` marker."""
    return running_queries[request.node.get_closest_marker("result_of").args].result()


@pytest.fixture
def folder(request, odd_folder) -> str:
    """Return the folder of the dataset in the test's ``result_of`` marker."""
    _, dataset = request.node.get_closest_marker("result_of").args
    return odd_folder if dataset == EDGE_CASES else data_folder(dataset)
