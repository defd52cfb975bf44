"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlake.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.samples import make_arrow_table, write_tables


def data_folder(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session with a large UTC offset to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return a data directory with a few hundred posts."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return a data directory with a few thousand posts."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return a data directory with enough posts to evaluate a model."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Create a data directory containing only edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows (tuples, or dicts that may omit fields)."""

    def create_df(schema: StructType | str, *rows: tuple | dict) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.createDataFrame(make_arrow_table(schema, rows), schema)

    return create_df
