"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from farebox.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("farebox-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(work),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
