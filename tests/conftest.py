import os
from pathlib import Path

import pytest

from affinity.session import build_session
from tests import datasets
from tests.support import CLUSTER_LIKE_SETTINGS, CapturedReports, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("affinity-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Force small tables through the code paths used for large ones."""
    with spark_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(params=["whole", "cut up"])
def either_route(request):
    """Run a test twice: with the default limits, and with ``cluster_like`` ones."""
    if request.param == "cut up":
        request.getfixturevalue("cluster_like")


@pytest.fixture
def reports(capsys):
    return CapturedReports(capsys)


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
