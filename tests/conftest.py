"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cxtriage.session import get_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cxtriage-tests-")
    session = get_session(
        "local[4]",
        app_name="cxtriage-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{work}/checkpoints"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cxtriage-run-")
