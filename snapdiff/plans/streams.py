"""Streaming jobs run over a replay of the stored feed or roster.

The input is split by date into two deliveries. Each job runs after each delivery, which also exercises restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from snapdiff.labels import FLAG
from snapdiff.operators.feed import batch_dates, in_batches
from snapdiff.plans import staff
from snapdiff.plans.staff import EMPLOYEE_KEY, FEED_SCHEMA, ROSTER_SCHEMA
from snapdiff.sources.scratch import new_scratch_path
from snapdiff.streaming.activity import EditBurstSessionizer, HourlyVolumeAggregator
from snapdiff.streaming.base import StreamJob, read_parquet_stream
from snapdiff.streaming.labelling import (
    ReplicaUpdater,
    RunningLabeller,
    SnapshotLabeller,
)
from snapdiff.streaming.snapshots import SnapshotLanding, SnapshotWatcher

MAX_DAYS_LATE = 2
BURST_GAP = timedelta(minutes=15)


def stream_against_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming record a CDC flag relative to the previous employee snapshot."""
    snapshot = staff.table(spark, data_dir, "employees_prev")
    job = SnapshotLabeller(
        spark, new_scratch_path(spark, "labels"), EMPLOYEE_KEY, snapshot
    )
    return _replay_feed(spark, data_dir, job).select("record_id", "emp_id", FLAG)


def stream_running_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming record a CDC flag relative to the latest known version of its employee."""
    job = RunningLabeller(
        spark, new_scratch_path(spark, "running-labels"), EMPLOYEE_KEY
    )
    return _replay_feed(spark, data_dir, job).select(
        "record_id", "emp_id", FLAG, "prior_record_id"
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming records into a replica of the employee table."""
    snapshot = staff.table(spark, data_dir, "employees_prev")
    job = ReplicaUpdater(
        spark, new_scratch_path(spark, "replica"), EMPLOYEE_KEY, snapshot
    )
    return _replay_feed(spark, data_dir, job)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records per hour and department, separating out those more than two days late."""
    return _replay_feed(
        spark,
        data_dir,
        HourlyVolumeAggregator(
            spark, new_scratch_path(spark, "volume"), ["dept"], MAX_DAYS_LATE
        ),
    )


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each employee's edits with a 15-minute gap and emit one change per session."""
    job = EditBurstSessionizer(
        spark, new_scratch_path(spark, "bursts"), EMPLOYEE_KEY, BURST_GAP, MAX_DAYS_LATE
    )
    return _replay_feed(spark, data_dir, job)


def stream_snapshot_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a landing directory for roster snapshots and count the changes in each once it is complete."""
    roster = staff.read_roster(spark, data_dir)
    landing = SnapshotLanding(spark, new_scratch_path(spark, "landing"), ROSTER_SCHEMA)
    job = SnapshotWatcher(
        spark, new_scratch_path(spark, "arrivals"), EMPLOYEE_KEY, landing
    )
    for dates in _split_delivery_dates(roster.dates):
        landing.deliver(roster.only(dates))
        job.catch_up(landing.announcements())
    return job.result()


def _replay_feed(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    feed_df = staff.feed(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    for delivery_no, dates in enumerate(
        _split_delivery_dates(batch_dates(feed_df)), start=1
    ):
        feed_df.filter(in_batches(dates)).write.parquet(
            f"{landing_dir}/delivery-{delivery_no}"
        )
        job.catch_up(read_parquet_stream(spark, landing_dir, FEED_SCHEMA))
    return job.result()


def _split_delivery_dates(dates: Sequence[date]) -> list[Sequence[date]]:
    midpoint = (len(dates) + 1) // 2
    return [dates[:midpoint], dates[midpoint:]]
