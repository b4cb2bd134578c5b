"""Diagnostic reports that count, explain or export the differences between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators import cells, checksums, explain, key_discovery, reports, tally
from snapdiff.plans import staff
from snapdiff.plans.staff import EMPLOYEE_KEY
from snapdiff.sources import events
from snapdiff.sources.scratch import new_scratch_path

IDS_PER_RANGE = 16


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the employee snapshot diff."""
    return tally.change_counts(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)


def key_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate employee IDs and the audit rows each would produce."""
    return tally.key_quality(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)


def business_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every employee column and column pair as a candidate key for matching rows across snapshots."""
    return key_discovery.rank_candidate_keys(*staff.snapshots(spark, data_dir))


def keyless_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full employee rows whose occurrence counts differ between the snapshots."""
    return tally.row_diff(*staff.snapshots(spark, data_dir))


def hash_false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee updates that a hash of delimiter-joined values fails to detect."""
    false_negatives = explain.delimited_false_negatives(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY
    )
    return false_negatives.select("emp_id", "changed_columns")


def range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare access grant checksums per employee ID range to find the ranges that need a row-level diff."""
    range_col = checksums.key_range("emp_id", IDS_PER_RANGE).alias("range_no")
    return checksums.compare_checksums(*staff.read_grants(spark, data_dir), range_col)


def cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of every changed employee cell."""
    return cells.cell_changes(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each employee column is populated, set to null or modified."""
    return cells.column_change_profile(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)


def nested_element_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return element-level changes to the skills, preferences and address fields of profiles."""
    prev, curr = staff.snapshots(spark, data_dir, "profiles")
    return cells.element_changes(
        prev, curr, EMPLOYEE_KEY, ["skills", "prefs", "address"]
    )


def change_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employee changes as JSON events, read them back and flatten their before and after images."""
    changes = events.change_events(*staff.snapshots(spark, data_dir), EMPLOYEE_KEY)
    return events.flatten_event_images(
        events.write_events(changes, new_scratch_path(spark, "events"))
    )


def change_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up change counts and rates by department and location, by department, and overall."""
    return reports.change_rate_rollup(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, ["dept", "location"]
    )


def control_total_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that reconcile each department's previous and current salary totals."""
    return reports.control_total_bridge(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, by="dept", amount="salary"
    )


def orphaned_by_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted employees still referenced by assignments, profiles, grants or reporting lines."""
    prev, curr = staff.snapshots(spark, data_dir)
    referencing_tables = {
        "assignment_rows": staff.table(spark, data_dir, "assignments_curr").select(
            "emp_id"
        ),
        "profile_rows": staff.table(spark, data_dir, "profiles_curr").select("emp_id"),
        "grant_rows": staff.read_grants(spark, data_dir)[1].select("emp_id"),
        "report_rows": curr.select("manager_id"),
    }
    return reports.orphaned_by_deletes(prev, curr, EMPLOYEE_KEY, referencing_tables)


def changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employees to resend because their employee record, assignments or grants changed."""
    snapshot_pairs = {
        "employee_changed": staff.snapshots(spark, data_dir),
        "assignments_changed": staff.snapshots(spark, data_dir, "assignments"),
        "grants_changed": staff.read_grants(spark, data_dir),
    }
    return tally.changed_entities(snapshot_pairs, EMPLOYEE_KEY)
