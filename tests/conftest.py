"""Shared fixtures for the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from listingflow.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from listingflow.operators.medians import MAX_LEVELS_CONFIG_KEY
from listingflow.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Data directory with 150 training ads."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Data directory with 1,500 training ads, enough for models to learn the signal."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Data directory with 15,000 training ads, enough for a classifier with thousands of classes."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Copy of the tiny dataset with edge-case rows injected."""
    return write_edge_case_tables(Path(tiny_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test. Teardown unsets them, so use only keys the session leaves at default."""
    overridden_keys = []

    def apply_overrides(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-table code paths: disable lookup broadcasts and compute medians by range narrowing."""
    configure({BROADCAST_BYTES_CONFIG_KEY: "-1", MAX_LEVELS_CONFIG_KEY: "4"})


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
