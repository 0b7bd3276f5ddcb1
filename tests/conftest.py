"""Shared fixtures: one local Spark session and helpers to build tiny ledgers."""

from __future__ import annotations

import os
import tempfile

import pytest

from leasebook.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leasebook-tests-")
    session = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
        "spark.local.dir": os.path.join(scratch, "local"),
        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def ledger_dir():
    return tempfile.mkdtemp(prefix="ledger-")
