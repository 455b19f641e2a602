"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import build_session
    extra = {}
    # A checkpoint folder of the test's own when the environment names none.
    if not os.environ.get("SPARK_CHECKPOINT_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    session = build_session("local[4]", app_name="kestrel-tests", shuffle_partitions=4,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
