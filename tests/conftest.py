"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tessera-tests",
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tessera-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"
