"""Audit queries that compare two snapshots and label rows by change type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.functions.columns import columns_except
from snapdiff.functions.digest import with_row_digest
from snapdiff.jobs.audit import run_audit, run_quarantined_audit
from snapdiff.jobs.tables import SnapshotSource, TableSpec, run_table_audits
from snapdiff.labels import FLAG, LOAD_TIME, ROW_HASH
from snapdiff.operators import explain
from snapdiff.operators.comparison import Comparison
from snapdiff.operators.feed import in_batches, is_upsert, latest_batch_date, payload
from snapdiff.plans import staff
from snapdiff.plans.staff import ASSIGNMENT_KEY, EMPLOYEE_KEY, GRANT_KEY, SIDES
from snapdiff.sources.audit import write_ordered_audit
from snapdiff.sources.scratch import new_scratch_path


def snapshot_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: label the current employees, write the audit by change type, and read it back."""
    prev_path, curr_path = (
        staff.table_path(data_dir, f"employees_{side}") for side in SIDES
    )
    return run_audit(
        spark, prev_path, curr_path, EMPLOYEE_KEY, new_scratch_path(spark, "audit")
    )


def inserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current employee rows whose id is new or null."""
    return Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY).inserts()


def updated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated employee rows with their current values."""
    return Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY).updates()


def unchanged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee rows that are unchanged between snapshots."""
    return Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY).unchanged()


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each previous employee row missing from the current snapshot. Only the id columns are read."""
    return (
        Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)
        .deletes()
        .select("emp_id", FLAG, LOAD_TIME)
    )


def audit_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit two full employee snapshots, treating rows missing from the current one as deletes."""
    return Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY).audit(
        full_snapshot=True
    )


def ordered_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee audit sorted by key, and return each row's number, id and flag."""
    audit = Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY).audit()
    exported = write_ordered_audit(
        audit, EMPLOYEE_KEY, new_scratch_path(spark, "ordered-audit")
    )
    return exported.select("row_no", "emp_id", FLAG)


def composite_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit assignments on the composite (dept, employee) key, across changes in column order and types."""
    return Comparison(
        *staff.snapshots(spark, data_dir, "assignments"), ASSIGNMENT_KEY
    ).audit()


def null_safe_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each current assignment once, using null-safe matching on dept and employee."""
    prev, curr = staff.snapshots(spark, data_dir, "assignments")
    return Comparison(prev, curr, ASSIGNMENT_KEY, null_safe_keys=True).label_once()


def keys_only_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit access grants, which have only key columns and so are never updated."""
    return Comparison(*staff.read_grants(spark, data_dir), GRANT_KEY).audit()


def small_previous_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all employees against the small pilot snapshot, which has string ids, without a shuffle."""
    pilot, employees = (
        staff.table(spark, data_dir, name) for name in ("pilot_staff", "employees_curr")
    )
    return Comparison(pilot, employees, EMPLOYEE_KEY, small_side="prev").audit()


def small_current_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the upserts in the latest batch against the full previous snapshot."""
    base, feed = staff.read_base_and_feed(spark, data_dir)
    upserts = feed.filter(in_batches([latest_batch_date(feed)]) & is_upsert())
    return Comparison(base, payload(upserts), EMPLOYEE_KEY, small_side="curr").audit()


def skewed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all upserts in the feed, a tenth of which belong to one shared account."""
    base, feed = staff.read_base_and_feed(spark, data_dir)
    return Comparison(base, payload(feed.filter(is_upsert())), EMPLOYEE_KEY).audit()


def tracked_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit employees, ignoring age and years of experience because they increase over time anyway."""
    return Comparison(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, ignore=["age", "years_exp"]
    ).audit()


def tolerant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit employees, ignoring case, whitespace, Unicode normalization form and floating-point noise."""
    return explain.tolerant_audit(
        Comparison(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)
    )


def typed_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit profiles, which have date, decimal, binary and nested values, and list the changed columns."""
    comparison = Comparison(
        *staff.snapshots(spark, data_dir, "profiles"),
        EMPLOYEE_KEY,
        ignore=["desk_code"],
    )
    return explain.audit_with_changed_columns(comparison).select(
        "emp_id", FLAG, "changed_columns"
    )


def added_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit profiles after a desk code column was added, flagging updates caused only by the new column."""
    comparison = Comparison(
        *staff.snapshots(spark, data_dir, "profiles"),
        EMPLOYEE_KEY,
        allow_added_columns=True,
    )
    return explain.audit_with_added_columns(comparison).select(
        "emp_id", *comparison.drift.added, FLAG, "only_added"
    )


def quarantined_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an employee audit with one row per id, and quarantine the rows with null or ambiguous ids."""
    output_dir = new_scratch_path(spark, "quarantined-audit")
    return run_quarantined_audit(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, output_dir
    ).audit


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current employee row's delimited SHA-256 digest, as stored by legacy systems."""
    employees = staff.table(spark, data_dir, "employees_curr")
    return with_row_digest(employees, columns_except(employees, EMPLOYEE_KEY)).select(
        "emp_id", ROW_HASH
    )


def delimited_digest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit employees using the delimited digest, for a parallel run with a system that uses it."""
    return Comparison(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, digest="delimited"
    ).audit()


def multi_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly audit of employees, assignments and access grants, and return the run log."""
    tables = [
        TableSpec(
            name,
            *(
                SnapshotSource(staff.table_path(data_dir, f"{name}_{side}"))
                for side in SIDES
            ),
            keys,
        )
        for name, keys in (("employees", EMPLOYEE_KEY), ("assignments", ASSIGNMENT_KEY))
    ]
    grants = (
        SnapshotSource(
            staff.table_path(data_dir, "access_grants"), f"side = '{side}'", ["side"]
        )
        for side in SIDES
    )
    tables.append(TableSpec("access_grants", *grants, GRANT_KEY))
    return run_table_audits(spark, tables, new_scratch_path(spark, "nightly"))
