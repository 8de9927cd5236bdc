"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.  Published tables and checkpoints go
to a fresh temporary folder for the test session.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerstar.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerstar-tests-")
    session = build_session("ledgerstar-tests", master="local[4]", shuffle_partitions=4)
    session.conf.set("spark.ledgerstar.lake", os.path.join(scratch, "lake"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="ledgerstar-scratch-")
