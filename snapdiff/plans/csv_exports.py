"""Queries over employee snapshots exported to CSV by an external tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.jobs.csv_audit import run_csv_audit, run_declared_csv_audit
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.tally import reconcile
from snapdiff.plans import staff
from snapdiff.plans.staff import EMPLOYEE_KEY, EMPLOYEE_SCHEMA, SIDES
from snapdiff.sources.csv_files import write_lines
from snapdiff.sources.csv_lines import check_lines, split_lines, valid_rows
from snapdiff.sources.csv_types import normalize_for_csv, type_drift
from snapdiff.sources.scratch import new_scratch_path

# Exported bonuses may have cents.
EXPORT_SCHEMA = EMPLOYEE_SCHEMA.replace("bonus bigint", "bonus double")
# The same schema with a decimal type that represents cents and every 64-bit bonus exactly.
EXACT_EXPORT_SCHEMA = EMPLOYEE_SCHEMA.replace("bonus bigint", "bonus decimal(38, 19)")


def csv_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exported files using inferred types, and write the audit sorted by key."""
    scratch_dir = new_scratch_path(spark, "csv-audit")
    prev_path, curr_path = _write_export_files(spark, data_dir, scratch_dir)
    return run_csv_audit(
        spark,
        prev_path,
        curr_path,
        f"{scratch_dir}/audit",
        deliver_as=StructType.fromDDL(EXPORT_SCHEMA),
    ).audit


def csv_multi_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exported files on id and dept using a declared schema, quarantining the lines that violate it."""
    scratch_dir = new_scratch_path(spark, "declared-csv-audit")
    prev_path, curr_path = _write_export_files(spark, data_dir, scratch_dir)
    schema = StructType.fromDDL(EXPORT_SCHEMA)
    return run_declared_csv_audit(
        spark, prev_path, curr_path, f"{scratch_dir}/output", ["emp_id", "dept"], schema
    ).audit


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported lines that violate the declared schema, with their location and rejection reason."""
    validated = check_lines(
        _data_lines(spark, data_dir), StructType.fromDDL(EXPORT_SCHEMA)
    )
    return validated.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "side", "line", "reason", "bad_column"
    )


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported column's type in both snapshots, and the common type that prevents false updates."""
    lines = _data_lines(spark, data_dir)
    return type_drift(
        *(
            split_lines(lines.filter(F.col("side") == side), _column_names())
            for side in SIDES
        )
    )


def csv_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose rows differ between the current export and the current employee table."""
    schema = StructType.fromDDL(EXACT_EXPORT_SCHEMA)
    exported = valid_rows(
        check_lines(_data_lines(spark, data_dir).filter("side = 'curr'"), schema)
    )
    table = normalize_for_csv(
        conform_to_schema(staff.table(spark, data_dir, "employees_curr"), schema)
    )
    return reconcile({"csv": exported, "table": table}, EMPLOYEE_KEY)


def _column_names() -> list[str]:
    return StructType.fromDDL(EXPORT_SCHEMA).names


def _data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.table(spark, data_dir, "csv_exports").filter("line_no > 1")


def _write_export_files(
    spark: SparkSession, data_dir: str, output_dir: str
) -> list[str]:
    """Write the stored lines as CSV files, and return the directories of the previous and current snapshots."""
    header_lines = staff.table(spark, data_dir, "csv_exports").filter("line_no = 1")
    headers = dict(header_lines.groupBy("side").agg(F.min("line")).collect())
    for side in SIDES:
        lines = _data_lines(spark, data_dir).filter(F.col("side") == side)
        write_lines(
            lines,
            headers.get(side) or ",".join(_column_names()),
            f"{output_dir}/{side}",
        )
    return [f"{output_dir}/{side}" for side in SIDES]
