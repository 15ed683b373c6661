"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from accountwire.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with daylight saving and a half-hour offset.

    Results must not depend on the session time zone, and UTC would hide any such dependency.
    """
    session = build_session(
        "accountwire-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset, with about two thousand accounts."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a sample dataset large enough to measure proportions and accuracy."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Path to the sample dataset with added nulls, duplicate rows and duplicate keys; skips if absent."""
    if not os.path.isdir(data_dir := _data_folder("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd.")
    return data_dir


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small edge-case tables with many nulls, duplicates, ties and malformed strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), [])
    )
