"""Graph queries over employee reporting lines and shared email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators import hierarchy, identity
from snapdiff.plans import staff

# An email address used by more IDs than this is treated as a shared mailbox.
MAX_MAILBOX_HOLDERS = 10


def reporting_chain_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees whose management chain changed at any level."""
    return hierarchy.chain_changes(
        *staff.snapshots(spark, data_dir), "emp_id", "manager_id"
    )


def changes_under_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct and indirect reports, and how many of them were inserted or updated."""
    return hierarchy.descendant_changes(
        *staff.snapshots(spark, data_dir), "emp_id", "manager_id"
    )


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deleted and inserted IDs by email to find employees whose key changed."""
    return identity.reissued_keys(*staff.snapshots(spark, data_dir), "emp_id", "email")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the IDs connected by email address across both snapshots and the feed."""
    tables = [
        *staff.snapshots(spark, data_dir),
        staff.feed(spark, data_dir).filter("NOT is_deleted"),
    ]
    return identity.identity_clusters(tables, "emp_id", "email", MAX_MAILBOX_HOLDERS)
