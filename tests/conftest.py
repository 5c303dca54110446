"""Shared pytest fixtures: Spark sessions and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_extracts import generate_edge_case_extracts
from tests.support import write_extracts
from tests.worked_example import build_example_extracts
from wardlight.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wardlight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Turkish has its own casing of I, month names and decimal separator, so it exposes locale-dependent code.
            "spark.driver.extraJavaOptions": f"-Duser.language=tr -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Share the codegen cache across sessions, so a job that runs on several datasets is compiled only once.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample extracts ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), generate_edge_case_extracts())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("example"), build_example_extracts())
