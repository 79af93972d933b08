"""Shared fixtures: one local Spark session and the hand-made sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from comanda.model import CHECK_LINES_SCHEMA, DAILY_TARGETS_SCHEMA
from comanda.session import local_session
from tests.sample import SAMPLE_LINES, SAMPLE_TARGETS


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="comanda-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comanda-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def lines(spark):
    return spark.createDataFrame(SAMPLE_LINES, CHECK_LINES_SCHEMA)


@pytest.fixture(scope="session")
def target_rows(spark):
    return spark.createDataFrame(SAMPLE_TARGETS, DAILY_TARGETS_SCHEMA)
