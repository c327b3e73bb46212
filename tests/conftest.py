"""Shared fixtures for the Spark session and test deliveries of source extracts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderlake.session import build_session
from orderlake.sources.delivery import ParquetDelivery
from orderlake.sources.store import TableStore
from tests.deliveries import make_dirty_delivery, write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Performance tests look up stages by ID, and Spark evicts stages beyond this limit.
        "spark.ui.retainedStages": "100000",
        "spark.log.level": "OFF",
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("orderlake-tests", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    return write_delivery(
        tmp_path_factory.mktemp("rough"), **make_dirty_delivery(small_dir)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory that builds a delivery from rows by table name; omitted tables are empty."""
    return lambda **tables: ParquetDelivery(
        spark, write_delivery(tmp_path_factory.mktemp("delivery"), **tables)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small datasets span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
