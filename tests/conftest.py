"""Shared fixtures.

``TEST_DATA_DIR`` points to the dataset directory. End-to-end tests run on a small synthetic
dataset of edge cases; ``--data-set NAME`` runs them on a dataset from that directory instead.
"""

import os

import pytest
from tests.support import start_session


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", help="run whole jobs on this data set, such as sf0.01"
    )
    parser.addoption(
        "--data-seed", type=int, default=1, help="vary the made-up data set"
    )
    parser.addoption(
        "--no-broadcast", action="store_true", help="treat every table as large"
    )


@pytest.fixture(scope="session")
def spark(request):
    session = start_session()
    if request.config.getoption("--no-broadcast"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path to a realistic dataset, for tests that need larger data volumes."""
    dataset_name = request.config.getoption("--data-set") or "sf0.01"
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_broadcast(configure):
    """Disable automatic broadcast joins so small tables exercise the large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
