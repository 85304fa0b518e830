"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tickwise.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickwise-tests-")
    session = build_session(
        "local[4]",
        app_name="tickwise-tests",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
