"""Shared fixtures: one local Spark session, and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from faregrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "faregrid-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="faregrid-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
