import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from smeltwork.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    TILE_ROWS,
    WHOLE_FILE_BYTES,
    build_session,
)
from smeltwork.sources.store import Store
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two task retries, as on a cluster, so tests can inject task failures.
    session = build_session("local[*,3]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def finished_cases():
    return {}


@pytest.fixture
def result_on(request, spark, finished_cases):
    """Provide a function that returns the result of the test's `query` for a data directory.

    Small jobs leave most cores idle, so the first parametrized case runs the queries for all cases concurrently.
    """

    def get_result(path):
        if request.function not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                finished_cases[request.function] = {
                    case: pool.submit(
                        lambda query: query(spark, path).toArrow(),
                        case.callspec.params["query"],
                    )
                    for case in cases
                }
        return finished_cases[request.function][request.node].result()

    return get_result


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def beyond_limits(configure):
    """Lower the size thresholds to force the large-data query plans on small inputs."""
    for limit, value in (
        (BROADCAST_BYTES, 0),
        (ROWS_PER_TASK, 200),
        (TILE_ROWS, 24),
        (WHOLE_FILE_BYTES, 1500),
    ):
        configure(limit.key, value)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)


@pytest.fixture(params=["within limits", "beyond limits"])
def either_plan(request):
    """Run a test with both the small-data and large-data query plans."""
    if request.param == "beyond limits":
        request.getfixturevalue("beyond_limits")
