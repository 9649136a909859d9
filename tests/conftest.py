"""Shared fixtures: one local Spark session, the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small scale used for exact comparisons."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = build_session(
        "tessera-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
               "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()
