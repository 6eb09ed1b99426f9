"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.plans.warehouse import create_star_schema
from starloom.schema import TABLES
from starloom.session import build_session
from starloom.sources.store import TableStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with 60,000 attempts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables: nulls, duplicates, extreme IDs and unusual text."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(store) -> TableStore:
    """Store initialized with the five empty star schema tables."""
    create_star_schema(store)
    return store
