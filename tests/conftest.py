"""Shared fixtures: one local session, and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from trackwell.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trackwell-tests-")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{tables_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{tables_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{tables_root()}/odd"
