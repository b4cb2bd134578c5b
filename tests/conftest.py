"""Shared test fixtures. ``TEST_DATA_DIR`` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snapdiff.session import session_conf
from snapdiff.sources.inline import inline_table
from tests.helpers import LARGE_DATA_CONF, override_conf
from tests.odd_staff import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=session_conf() | local_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("odd"),
            data_root / "sf0.001",
            generate_edge_case_rows(seed=1),
        )
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return str(
        write_tables(tmp_path_factory.mktemp("empty"), data_root / "sf0.001", {})
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, *rows: inline_table(spark, rows, schema)


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a helper that writes a DataFrame as Parquet and returns its path."""

    def write_parquet(df) -> str:
        path = str(tmp_path_factory.mktemp("table") / "rows")
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def as_if_large(spark):
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_either_size(request, spark):
    """Run a test once with the query plans for small tables and once with those for large, skewed tables."""
    with override_conf(
        spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}
    ):
        yield
