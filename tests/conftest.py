"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lapsebook.operators.ordered import LARGE_GROUP_CONF_KEY
from lapsebook.operators.usage import SKEWED_ACCOUNT_CONF_KEY
from lapsebook.session import build_session
from tests.samples import EXAMPLE_TABLES, generate_edge_case_tables
from tests.support import session_conf, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are tiny, so they run fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def dataset_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small() -> str:
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def low_limits(spark) -> Iterator[None]:
    """Lower the thresholds so that even small accounts exercise the skew-handling code paths."""
    overrides = {
        LARGE_GROUP_CONF_KEY: "6",
        SKEWED_ACCOUNT_CONF_KEY: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, overrides):
        yield
