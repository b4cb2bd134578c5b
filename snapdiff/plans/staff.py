"""Readers for the staff extracts: one Parquet file or directory per table, named ``<table>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.archive import Archive

EMPLOYEE_KEY = ["emp_id"]
ASSIGNMENT_KEY = ["dept_id", "emp_id"]
GRANT_KEY = ["emp_id", "entitlement"]
SIDES = ("prev", "curr")

# Extraction dates of the previous and current snapshots.
PREV_DATE = date(2025, 6, 1)
CURR_DATE = date(2025, 6, 16)

EMPLOYEE_SCHEMA = (
    "emp_id bigint, first_name string, last_name string, dept string, role string, location string,"
    " salary bigint, bonus bigint, age bigint, years_exp bigint, manager_id bigint, team_size bigint,"
    " rating double, status string, email string"
)
FEED_SCHEMA = f"record_id bigint, batch_date date, changed_at timestamp_ntz, is_deleted boolean, {EMPLOYEE_SCHEMA}"
ROSTER_SCHEMA = "emp_id bigint, snapshot_date date, dept_id bigint, pay_band int, salary bigint, terms string, status string"

# Tables that have a schema contract with their source. Other schemas drift and are inferred from the files.
_DECLARED_SCHEMAS = {
    "employees_prev": EMPLOYEE_SCHEMA,
    "employees_curr": EMPLOYEE_SCHEMA,
    "employee_feed": FEED_SCHEMA,
    "roster_snapshots": ROSTER_SCHEMA,
    "access_grants": "emp_id bigint, entitlement string, side string",
    "csv_exports": "file_id bigint, line_no int, side string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using its declared schema if it has one."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def snapshots(
    spark: SparkSession, data_dir: str, name: str = "employees"
) -> tuple[DataFrame, DataFrame]:
    """Read the previous and current snapshots of employees, assignments or profiles."""
    return table(spark, data_dir, f"{name}_prev"), table(
        spark, data_dir, f"{name}_curr"
    )


def read_grants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the previous and current access grants."""
    grants = table(spark, data_dir, "access_grants")
    return grants.filter("side = 'prev'").drop("side"), grants.filter(
        "side = 'curr'"
    ).drop("side")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of daily employee increments."""
    return table(spark, data_dir, "employee_feed")


def read_base_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the base employee snapshot and the change feed that applies to it."""
    return table(spark, data_dir, "employees_prev"), feed(spark, data_dir)


def read_roster(spark: SparkSession, data_dir: str) -> Archive:
    """Read the month-end payroll snapshots."""
    return Archive(table(spark, data_dir, "roster_snapshots"), EMPLOYEE_KEY)
