"""Shared fixtures: one local Spark session, the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd (a small copy of the
tables with extra nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplytics.plans.warehouse import star
from shoplytics.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("shoplytics-tests", cores=8, shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplytics-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return tables_dir("odd")


def write_star(spark, tables: str) -> str:
    """A folder with the warehouse tables and serving frames built from ``tables``."""
    built, folder = star(spark, tables), tempfile.mkdtemp(prefix="star-")
    frames = built.warehouse().by_name() | {"orders_enriched": built.orders_enriched, "items_enriched": built.items_enriched}
    for name, frame in frames.items():
        frame.write.parquet(os.path.join(folder, name))
    return folder


@pytest.fixture(scope="session")
def odd_star(spark, odd_dir) -> str:
    return write_star(spark, odd_dir)


@pytest.fixture(scope="session")
def small_star(spark, small_dir) -> str:
    return write_star(spark, small_dir)
