"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os

import pytest

from privara.session import build_session

# Secret used for keyed pseudonyms and fakes in tests only.
TEST_SECRET = "unit-test-secret"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="privara-tests", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
