"""Batch queries on the change feed of daily employee increments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from snapdiff.jobs.increments import DailyIncrementLoader, roll_back_batch
from snapdiff.labels import FLAG
from snapdiff.operators import arrivals, bitemporal, feed, history
from snapdiff.plans import staff
from snapdiff.plans.staff import EMPLOYEE_KEY
from snapdiff.sources.scratch import new_scratch_path
from snapdiff.sources.versioned import VersionedTable

DEFAULT_MOMENT = datetime(2025, 6, 6)


def feed_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal change set equivalent to applying the full feed to the previous employee snapshot."""
    return feed.net_changes(*staff.read_base_and_feed(spark, data_dir), EMPLOYEE_KEY)


def feed_replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs for which replaying the feed on the previous snapshot does not reproduce the current one."""
    prev, curr = staff.snapshots(spark, data_dir)
    return feed.replay_drift(prev, staff.feed(spark, data_dir), curr, EMPLOYEE_KEY)


def state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Reconstruct the employee table at ``as_of``, flagging rows that were delivered after that time."""
    return feed.state_as_of(
        *staff.read_base_and_feed(spark, data_dir), EMPLOYEE_KEY, as_of
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, null-key, late and superseded records per batch."""
    return arrivals.arrival_report(staff.feed(spark, data_dir), EMPLOYEE_KEY)


def history_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a version history from the feed, ignoring no-op records, and read it back."""
    table = VersionedTable(spark, new_scratch_path(spark, "feed-history"))
    table.overwrite(
        history.history_from_feed(staff.feed(spark, data_dir), EMPLOYEE_KEY)
    )
    return table.read()


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each row version with its valid time and system time, so any day's report can be reproduced."""
    table = VersionedTable(spark, new_scratch_path(spark, "bitemporal-history"))
    table.overwrite(
        bitemporal.bitemporal_history(staff.feed(spark, data_dir), EMPLOYEE_KEY)
    )
    return table.read()


def daily_increment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the state from the previous employee snapshot, apply each daily increment and return the job log."""
    base, records = staff.read_base_and_feed(spark, data_dir)
    job = DailyIncrementLoader(spark, new_scratch_path(spark, "daily"), EMPLOYEE_KEY)
    job.state.seed(base)
    return job.run(records)


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employees with the full feed applied, roll back the latest batch and return the corrected IDs."""
    base, records = staff.read_base_and_feed(spark, data_dir)
    root = new_scratch_path(spark, "rollback")
    table = VersionedTable(spark, f"{root}/table")
    corrections = VersionedTable(spark, f"{root}/corrections")
    table.overwrite(feed.payload(feed.replay(base, records, EMPLOYEE_KEY)))
    rollback_df = roll_back_batch(
        table, corrections, base, records, EMPLOYEE_KEY, feed.latest_batch_date(records)
    )
    return rollback_df.select(
        "emp_id", FLAG, "undone_record_id", "restored_record_id"
    ).distinct()
