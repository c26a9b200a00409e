"""Session-scoped Spark and dataset fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests import datasets
from tests.support import write_tables
from tillroll import build_session

# On tables this small, optimising generated code costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def generated_small() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def generated() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked-example"), datasets.WORKED_EXAMPLE
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
