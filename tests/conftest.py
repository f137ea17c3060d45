"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablewright import workspace
from tablewright.operators.cleaning import duplicates
from tablewright.operators.relational import skew
from tablewright.operators.statistics import group_quantiles, quantiles, ranks
from tablewright.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test data is tiny, so the C2 JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tablewright tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small source tables with nulls, duplicates, ties and edge-case strings."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture
def full_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(full_shuffles, monkeypatch):
    """Force small inputs through the large-data code paths: salted shuffles and multiple passes."""
    monkeypatch.setattr(workspace, "SMALL_BYTES", -1)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    monkeypatch.setattr(duplicates, "FEW_COPIES", 2)
    monkeypatch.setattr(quantiles, "PARTS_PER_PASS", 16)
    monkeypatch.setattr(group_quantiles, "PARTS_PER_CELL", 16)
    monkeypatch.setattr(ranks, "MIN_CROWDED_SIZE", 8)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice: with the default settings and with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
