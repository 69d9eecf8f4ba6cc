"""Shared pytest fixtures for the Spark session and input data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from orderpulse.operators.scoring import MAX_MATRIX_ITEMS_SETTING
from orderpulse.operators.skew import MAX_GROUP_ROWS_SETTING
from orderpulse.session import build_session, temporary_settings
from tests.tables import TEST_TABLE_SCHEMAS, make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# The suite's many short queries run faster without the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Low thresholds make small tables exercise the code paths for skewed groups and large catalogues.
LOW_LIMIT_SETTINGS = {MAX_GROUP_ROWS_SETTING: 5, MAX_MATRIX_ITEMS_SETTING: 0}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a large UTC offset, since results must not depend on the time zone."""
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={session_dir}/derby.log",
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("orderpulse tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def tight_limits(configure):
    configure(LOW_LIMIT_SETTINGS)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create an input directory where every table except customers and products is empty."""
    dimension_tables = {"customers": [(1, "one")], "products": [(1, "one")]}
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TEST_TABLE_SCHEMAS, []) | dimension_tables,
    )
