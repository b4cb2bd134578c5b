"""Queries that incrementally update stored tables from the previous snapshot to the current one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.jobs.digest_store import DigestStore
from snapdiff.jobs.erasure import PersonalDataTable, erase_subjects
from snapdiff.jobs.folders import write_partitioned, sync_partitions
from snapdiff.jobs.history import IncrementalHistory
from snapdiff.jobs.joined_view import JoinedView, find_changed_keys
from snapdiff.jobs.merge import run_merge
from snapdiff.jobs.summary import MaterializedSummary
from snapdiff.jobs.surrogates import SurrogateKeyLoader
from snapdiff.jobs.upsert import UpsertTarget
from snapdiff.labels import FLAG
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.feed import payload, replay
from snapdiff.operators.pairing import ambiguous_in_either
from snapdiff.operators.skew import lookup_join
from snapdiff.operators.tally import row_diff
from snapdiff.plans import staff
from snapdiff.plans.staff import CURR_DATE, EMPLOYEE_KEY, PREV_DATE
from snapdiff.sources.scratch import materialize, new_scratch_path
from snapdiff.sources.versioned import VersionedTable


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table from the previous employee snapshot, upsert the current one and read the table back."""
    prev, curr = staff.snapshots(spark, data_dir)
    target = UpsertTarget(spark, new_scratch_path(spark, "upsert"), EMPLOYEE_KEY)
    target.seed(prev)
    return target.merge(curr, run_id=str(CURR_DATE))


def hash_store_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the previous employee snapshot and then the current one twice against the same digest store."""
    prev, curr = staff.snapshots(spark, data_dir)
    store = DigestStore(spark, new_scratch_path(spark, "digests"), EMPLOYEE_KEY)
    run_results = [
        store.run(df, run_id=str(run_no)).select(
            F.lit(run_no).alias("run_no"), "emp_id", FLAG
        )
        for run_no, df in enumerate([prev, curr, curr], start=1)
    ]
    return reduce(DataFrame.unionByName, run_results)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the previous and then the current employees into a new history, excluding IDs ambiguous in either."""
    prev, curr = staff.snapshots(spark, data_dir)
    history = IncrementalHistory(
        spark, new_scratch_path(spark, "history"), EMPLOYEE_KEY
    )
    ambiguous_keys = materialize(ambiguous_in_either(prev, curr, EMPLOYEE_KEY))
    history.merge(
        lookup_join(prev, ambiguous_keys, EMPLOYEE_KEY, "left_anti"), PREV_DATE
    )
    return history.merge(
        lookup_join(curr, ambiguous_keys, EMPLOYEE_KEY, "left_anti"), CURR_DATE
    )


def aggregate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and incrementally refresh headcount and salary aggregates by department and status, flagging changes."""
    prev, curr = (
        df.select("dept", "status", "salary") for df in staff.snapshots(spark, data_dir)
    )
    summary = MaterializedSummary(
        spark,
        new_scratch_path(spark, "summary"),
        by=["dept", "status"],
        amount="salary",
    )
    summary.build(prev)
    aggregates = summary.refresh(row_diff(prev, curr), curr, run_id=str(CURR_DATE))
    return aggregates.toDF(
        "dept", "status", "headcount", "salary_sum", "salary_max", FLAG
    )


def changed_folder_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the previous assignments partitioned by start month, then rewrite only the changed partitions."""
    prev, curr = staff.snapshots(spark, data_dir, "assignments")
    start_month = "trunc(start_date, 'month') AS start_month"
    target = VersionedTable(
        spark, new_scratch_path(spark, "assignments"), ["start_month"]
    )
    write_partitioned(
        target, conform_to_schema(prev, curr.schema).selectExpr("*", start_month)
    )
    return sync_partitions(target, curr.selectExpr("*", start_month))


def joined_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the join of previous assignments and employees, refresh the changed IDs and return the changes."""

    def read_aligned_snapshots(name: str, *columns: str) -> tuple[DataFrame, DataFrame]:
        prev, curr = (
            df.select(*columns) for df in staff.snapshots(spark, data_dir, name)
        )
        return conform_to_schema(prev, curr.schema), curr

    snapshot_pairs = [
        read_aligned_snapshots(
            "assignments", "dept_id", "emp_id", "weekly_hours", "start_date"
        ),
        read_aligned_snapshots("employees", "emp_id", "role", "salary", "status"),
    ]
    prev_tables, curr_tables = zip(*snapshot_pairs)
    view = JoinedView(
        spark, new_scratch_path(spark, "staffing"), EMPLOYEE_KEY, matched="has_employee"
    )
    view.build(*prev_tables)
    return view.refresh(
        find_changed_keys(snapshot_pairs, EMPLOYEE_KEY),
        *curr_tables,
        run_id=str(CURR_DATE),
    )


def surrogate_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster snapshots into a warehouse with a stable surrogate key per person and read them back."""
    loader = SurrogateKeyLoader(
        spark, new_scratch_path(spark, "warehouse"), EMPLOYEE_KEY
    )
    return loader.load(staff.table(spark, data_dir, "roster_snapshots"))


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current snapshot with the feed replayed on the previous one and return the outcome per ID."""
    prev, curr = staff.snapshots(spark, data_dir)
    replayed = payload(replay(prev, staff.feed(spark, data_dir), EMPLOYEE_KEY))
    return run_merge(
        prev, curr, replayed, EMPLOYEE_KEY, new_scratch_path(spark, "merge")
    ).outcomes


def archive_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed and roster, erase the employees deleted at the source and return the remaining rows."""
    root = new_scratch_path(spark, "archives")

    def write_archive(
        name: str, date_col: str, *reference_cols: str
    ) -> tuple[str, PersonalDataTable]:
        table = VersionedTable(spark, f"{root}/{name}", [date_col])
        table.overwrite(staff.table(spark, data_dir, name))
        return name, PersonalDataTable(table, "emp_id", reference_cols)

    def read_archive(name: str, table: VersionedTable) -> DataFrame:
        return table.read().withColumns(
            {"table_name": F.lit(name), "archive_date": F.col(table.partition_by[0])}
        )

    archives = dict(
        [
            write_archive("employee_feed", "batch_date", "manager_id"),
            write_archive("roster_snapshots", "snapshot_date"),
        ]
    )
    prev_keys, curr_keys = (
        df.select(EMPLOYEE_KEY).distinct() for df in staff.snapshots(spark, data_dir)
    )
    deleted_keys = prev_keys.join(curr_keys, EMPLOYEE_KEY, "left_anti")
    erase_subjects(
        archives,
        deleted_keys,
        VersionedTable(spark, f"{root}/receipts"),
        run_id=str(CURR_DATE),
    )
    feed_df, roster_df = (
        read_archive(name, archive.table) for name, archive in archives.items()
    )
    return feed_df.unionByName(roster_df, allowMissingColumns=True).select(
        "table_name",
        "archive_date",
        "record_id",
        "emp_id",
        "manager_id",
        "salary",
        "status",
    )
