"""Shared fixtures: a local SparkSession and the release directories used as test data."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from geneweft.session import build_session, changed_settings
from tests import releases


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "geneweft tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # As on a cluster, tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session config."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_release(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def odd_release(samples, tmp_path_factory) -> str:
    """Write a release containing the small sample tables plus handwritten edge-case rows."""
    return releases.write_edge_case_release(
        samples / "sf0.01", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_release(tiny_release, tmp_path_factory) -> str:
    return releases.write_empty_release(
        Path(tiny_release), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def delivered_release(tiny_release, tmp_path_factory) -> str:
    """Write the tiny release in the providers' raw formats: JSON Lines and text, not Parquet."""
    return releases.write_raw_release(
        Path(tiny_release), tmp_path_factory.mktemp("delivered")
    )
