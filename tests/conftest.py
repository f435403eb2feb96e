"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.compare import LARGE_SCALE_CONF
from tests.shop import edge_case_shop_tables, small_shop_tables, write_tables
from tillstar.plans.incremental import FEED_FACTS
from tillstar.plans.load import load
from tillstar.session import build_session
from tillstar.sources.tables import read_raw_tables
from tillstar.warehouse.catalog import Warehouse


@pytest.fixture(scope="session")
def spark():
    conf = {
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    }
    session = build_session(os.cpu_count(), conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure):
    for setting in LARGE_SCALE_CONF.items():
        configure(*setting)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_shop_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **small_shop_tables())


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return read_raw_tables(spark, small_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.in_shared_folder(spark)


@pytest.fixture
def loaded(spark, small) -> Warehouse:
    """Return a warehouse loaded with the small shop dataset and ready for the incremental feed."""
    warehouse = Warehouse.in_shared_folder(spark, FEED_FACTS)
    load(small, warehouse)
    return warehouse
