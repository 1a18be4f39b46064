"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from transitreach.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def smallest(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "transitreach-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
