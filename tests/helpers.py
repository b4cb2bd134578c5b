"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from snapdiff.labels import LOAD_TIME
from snapdiff.plans.statements import load_sql_statement
from snapdiff.session import HOT_KEY_ROWS
from snapdiff.sources.files import HadoopPath

# Simulate large data: disable automatic broadcast joins and lower the hot key threshold to three rows.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "3"}


@contextmanager
def override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, dropping a DataFrame's load timestamp. Floats use repr so NaN and -0.0 are exact."""
    if isinstance(rows, DataFrame):
        rows = rows.drop(LOAD_TIME).toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(
            repr(value) if isinstance(value, (float, list, dict)) else value
            for value in r
        )
        for r in rows
    )


def run_duckdb_query(data_dir: object, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(str(data_dir)).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(data_dir: object, query_name: str) -> Counter:
    """Return the expected rows for a built-in query by running its SQL in DuckDB."""
    return to_multiset(run_duckdb_query(data_dir, load_sql_statement(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def crash_before_publish(path_part: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` publishes to paths containing ``path_part``, fail the next, and assert that the block raises."""
    create_json = HadoopPath.create_json
    published = []

    def create_json_or_fail(location: HadoopPath, content: dict) -> None:
        if path_part in location.path:
            if len(published) == after:
                raise OSError("stopped by the test")
            published.append(location)
        create_json(location, content)

    with mock.patch.object(
        HadoopPath, "create_json", create_json_or_fail
    ), pytest.raises(Exception, match="by the test"):
        yield
