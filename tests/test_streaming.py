"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from snapdiff.functions.digest import DIGEST_COLUMN
from snapdiff.operators import skew, timeline
from snapdiff.operators.feed import batch_dates, days_late
from snapdiff.plans import staff
from snapdiff.session import BROADCAST_BYTES
from snapdiff.sources.replica import Replica
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.activity import EditBurstSessionizer, HourlyVolumeAggregator
from snapdiff.streaming.base import is_new, read_parquet_stream
from snapdiff.streaming.labelling import (
    ReplicaUpdater,
    RunningLabeller,
    SnapshotLabeller,
)
from snapdiff.streaming.snapshots import SnapshotLanding, SnapshotWatcher
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    override_conf,
    get_expected_rows,
    crash_before_publish,
)

KEY = ["emp_id"]
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
RECORD_SCHEMA = "record_id bigint, batch_date date, changed_at timestamp_ntz, is_deleted boolean, emp_id int, v string"


class FeedReplayer:
    """Write subsets of the feed to a landing directory and restart the job on the same paths after each."""

    def __init__(self, spark, data_dir, work_dir, query_name):
        self.base, self.feed = staff.read_base_and_feed(spark, data_dir)
        self._spark = spark
        self._landing = str(work_dir / "landing")
        output = str(work_dir / "output")
        self.job, self._columns = {
            "stream_against_snapshot": (
                lambda: SnapshotLabeller(spark, output, KEY, self.base),
                ["record_id", "emp_id", "cdc_flag"],
            ),
            "stream_running_changes": (
                lambda: RunningLabeller(spark, output, KEY),
                ["record_id", "emp_id", "cdc_flag", "prior_record_id"],
            ),
            "stream_upsert": (
                lambda: ReplicaUpdater(spark, output, KEY, self.base),
                ["*"],
            ),
            "stream_hourly_volume": (
                lambda: HourlyVolumeAggregator(spark, output, ["dept"], 2),
                ["*"],
            ),
            "stream_edit_bursts": (
                lambda: EditBurstSessionizer(
                    spark, output, KEY, timedelta(minutes=15), 2
                ),
                ["*"],
            ),
        }[query_name]

    def land(self, condition) -> None:
        self.feed.filter(condition).write.mode("append").parquet(self._landing)

    def stream(self):
        return read_parquet_stream(
            self._spark, self._landing, staff.FEED_SCHEMA, max_files=1
        )

    def catch_up(self) -> None:
        self.job().catch_up(self.stream())

    def rows(self):
        return to_multiset(self.job().result().select(self._columns))


@pytest.mark.parametrize(
    ("query", "stop_at"),
    [
        ("stream_against_snapshot", "/seen/"),
        ("stream_running_changes", "/known/"),
        ("stream_running_changes", "/seen/"),
        ("stream_upsert", "/records/"),
        ("stream_hourly_volume", "/counts/"),
        ("stream_edit_bursts", "/seen/"),
    ],
)
def test_stream_is_exactly_once_after_crash_between_writes(
    spark, odd_dir, tmp_path, query, stop_at
):
    replayer = FeedReplayer(spark, odd_dir, tmp_path, query)
    split_date = batch_dates(replayer.feed)[3]
    replayer.land(F.col("batch_date") <= split_date)
    replayer.catch_up()
    replayer.land(F.col("batch_date") >= split_date)
    with crash_before_publish(stop_at):
        replayer.catch_up()
    replayer.catch_up()
    assert replayer.rows() == get_expected_rows(odd_dir, query)


@pytest.mark.parametrize(
    "query",
    [
        f"stream_{name}"
        for name in (
            "against_snapshot",
            "running_changes",
            "upsert",
            "hourly_volume",
            "edit_bursts",
        )
    ],
)
def test_overlapping_out_of_order_files_do_not_affect_result(
    spark, odd_dir, tmp_path, query
):
    replayer = FeedReplayer(spark, odd_dir, tmp_path, query)
    for condition in (
        "record_id % 3 = 0",
        "record_id % 3 = 1 OR record_id % 2 = 0",
        "record_id % 3 = 2",
    ):
        replayer.land(condition)
    replayer.catch_up()
    assert replayer.rows() == get_expected_rows(odd_dir, query)
    if hasattr(replayer.job(), "set_aside"):
        late_records = to_multiset(
            replayer.feed.filter(days_late() > 2).dropDuplicates(["record_id"])
        )
        assert (
            late_records
            and to_multiset(replayer.job().set_aside.read()) == late_records
        )


def test_batch_date_split_across_files_and_restarts_is_labelled_as_one_batch(
    spark, table, tmp_path
):
    schema = "record_id bigint, batch_date date, changed_at timestamp_ntz, is_deleted boolean, emp_id int, v string"
    landing_dir = str(tmp_path / "landing")
    # The February records arrive out of order, then a January record arrives after a March record.
    steps = [
        ((2, FEB, 11, "b"), [(2, "I", None)]),
        ((1, FEB, 10, "a"), [(1, "I", None), (2, "U", 1)]),
        ((3, MAR, 13, "c"), [(1, "I", None), (2, "U", 1), (3, "U", 2)]),
        (
            (4, JAN, 12, "c"),
            [(1, "STALE", None), (2, "STALE", None), (3, "NC", 4), (4, "I", None)],
        ),
        (
            (5, MAR, 12, "c"),
            [
                (1, "STALE", None),
                (2, "STALE", None),
                (3, "NC", 5),
                (4, "I", None),
                (5, "NC", 4),
            ],
        ),
    ]
    for (record_id, batch_date, hour, value), expected_labels in steps:
        record = table(
            schema, (record_id, batch_date, datetime(2025, 1, 1, hour), False, 7, value)
        )
        record.write.mode("append").parquet(landing_dir)
        job = RunningLabeller(spark, str(tmp_path / "output"), KEY)
        job.catch_up(read_parquet_stream(spark, landing_dir, schema))
        assert to_multiset(
            job.result().select("record_id", "cdc_flag", "prior_record_id")
        ) == to_multiset(expected_labels)


@pytest.mark.parametrize("query", ["stream_against_snapshot", "stream_running_changes"])
def test_input_files_are_read_once(spark, odd_dir, tmp_path, as_if_large, query):
    replayer = FeedReplayer(spark, odd_dir, tmp_path, query)
    replayer.land("true")
    streaming_query = replayer.job().start(replayer.stream())
    streaming_query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in streaming_query.recentProgress)
        == replayer.feed.count()
    )


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a function that writes and processes (record_id, batch_date, emp_id, v) changes, timestamped in ID order."""
    landing_dir = str(tmp_path / "landing")

    def write_and_process(job, *changes):
        records = [
            (record_id, batch_date, datetime(2025, 1, 1, record_id), False, *row)
            for record_id, batch_date, *row in changes
        ]
        table(RECORD_SCHEMA, *records).write.mode("append").parquet(landing_dir)
        job.catch_up(read_parquet_stream(spark, landing_dir, RECORD_SCHEMA))

    return write_and_process


def test_running_labeller_rereads_only_open_date_partition(spark, tmp_path, deliver):
    job = RunningLabeller(spark, str(tmp_path / "output"), KEY)
    with mock.patch.object(job.audit, "read", wraps=job.audit.read) as read_spy:
        deliver(job, (1, JAN, 7, "a"), (2, FEB, 8, "a"))
        deliver(job, (3, MAR, 7, "a"), (4, APR, 8, "b"))
    assert {
        batch_date
        for call in read_spy.call_args_list
        for batch_date in call.kwargs["partitions"]
    } == {str(FEB)}
    assert to_multiset(
        VersionedTable(spark, tmp_path / "output/known").read().select("record_id")
    ) == to_multiset([(1,), (2,), (3,)])


def test_only_state_rows_are_shuffled_with_digest(
    spark, tmp_path, deliver, as_if_large
):
    job = RunningLabeller(spark, str(tmp_path / "output"), KEY)
    deliver(job, (1, JAN, 7, "a"))
    original_repartition = timeline.sized_repartition
    shuffled_rows = []

    def capture_and_repartition(df, *args):
        shuffled_rows.extend(
            df.select("record_id", F.isnotnull(DIGEST_COLUMN)).collect()
        )
        return original_repartition(df, *args)

    with mock.patch.object(timeline, "sized_repartition", capture_and_repartition):
        deliver(job, (2, FEB, 7, "a"))
    assert to_multiset(shuffled_rows) == to_multiset([(1, True), (2, False)])
    assert to_multiset(job.result().select("record_id", "cdc_flag")) == to_multiset(
        [(1, "I"), (2, "NC")]
    )


def test_state_stays_correct_with_null_keys_duplicates_late_data_and_empty_batches(
    spark, tmp_path, deliver
):
    job = RunningLabeller(spark, str(tmp_path / "output"), KEY)
    deliver(
        job,
        (1, JAN, 7, "a"),
        (1, JAN, 7, "a"),
        (2, JAN, None, "a"),
        (3, FEB, 8, None),
        (4, APR, None, None),
    )
    deliver(job)
    with crash_before_publish("/known/"):
        deliver(job, (1, JAN, 7, "a"), (5, JAN, 7, None))
    deliver(job, (6, MAR, 7, None), (7, MAR, 8, ""))
    expected_labels = [
        (1, "I", None),
        (3, "I", None),
        (5, "U", 1),
        (6, "NC", 5),
        (7, "U", 3),
    ]
    assert to_multiset(
        job.result().select("record_id", "cdc_flag", "prior_record_id")
    ) == to_multiset(expected_labels)


def test_static_snapshot_is_read_once_without_per_batch_size_checks(
    spark, tmp_path, deliver, as_if_large
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_read(_):
        rows_read.add(1)
        return "a"

    snapshot = spark.range(10).select(
        F.col("id").cast("int").alias("emp_id"), count_read("id").alias("v")
    )
    job = SnapshotLabeller(
        spark, str(tmp_path / "output"), KEY, snapshot.union(spark.sql("SELECT 7, 'b'"))
    )
    with mock.patch.object(
        skew, "fits_broadcast", wraps=skew.fits_broadcast
    ) as fits_broadcast_spy:
        deliver(job, (1, JAN, 7, "b"))
        deliver(job, (2, FEB, 8, "b"))
    assert (rows_read.value, fits_broadcast_spy.call_count) == (10, 0)
    assert to_multiset(job.result().select("record_id", "cdc_flag")) == to_multiset(
        [(1, "NC"), (2, "U")]
    )


@pytest.mark.parametrize(
    "limit", ["1000000", "1000", "1"], ids=["all_fit", "a_part_fits", "nothing_fits"]
)
def test_null_and_duplicate_keys_are_labelled_correctly_at_any_broadcast_limit(
    spark, table, tmp_path, deliver, limit
):
    edge_case_rows = [(None, "a"), (1, None), (2, "a"), (2, "a"), (3, "a"), (3, "b")]
    snapshot = table(
        "emp_id int, v string",
        *edge_case_rows,
        *((key, "a") for key in range(100, 150)),
    )
    expected_labels = {
        (None, "a"): "I",
        (1, None): "NC",
        (1, ""): "U",
        (2, "a"): "NC",
        (3, "b"): "NC",
        (3, "c"): "U",
    }
    changes = [(record_id, JAN, *row) for record_id, row in enumerate(expected_labels)]
    with override_conf(spark, LARGE_DATA_CONF | {BROADCAST_BYTES: limit}):
        for batch in ([], changes + changes[:2]):
            job = SnapshotLabeller(spark, str(tmp_path / "output"), KEY, snapshot)
            deliver(job, *batch)
    assert to_multiset(job.result().select("emp_id", "v", "cdc_flag")) == to_multiset(
        (*row, flag) for row, flag in expected_labels.items()
    )


def test_tables_appended_per_batch_are_compacted(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("snapdiff.streaming.base.COMPACT_AFTER", 2)
    replayer = FeedReplayer(spark, odd_dir, tmp_path, "stream_hourly_volume")
    for remainder in range(5):
        replayer.land(f"record_id % 5 IN (0, {remainder})")
    replayer.catch_up()
    assert replayer.rows() == get_expected_rows(odd_dir, "stream_hourly_volume")
    for name in ("seen", "counts"):
        versioned_table = VersionedTable(spark, tmp_path / "output" / name)
        assert len(versioned_table.latest().folders) <= 2 * len(
            versioned_table.partitions()
        )


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    replayer = FeedReplayer(spark, odd_dir, tmp_path, "stream_hourly_volume")
    replayer.land("record_id % 2 = 0")
    streaming_query = replayer.job().start(
        replayer.stream(), interval="100 milliseconds"
    )
    try:
        streaming_query.processAllAvailable()
        assert replayer.rows() != get_expected_rows(odd_dir, "stream_hourly_volume")
        replayer.land("record_id % 2 = 1")
        # Call twice: the first call may return after a file listing that started just before the new file arrived.
        streaming_query.processAllAvailable()
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert replayer.rows() == get_expected_rows(odd_dir, "stream_hourly_volume")


def test_is_new_batch_raises_when_checkpoint_is_behind_output(spark, table, tmp_path):
    output = VersionedTable(spark, tmp_path)
    output.append(table("k int", (1,)), batch_id=5)
    assert (is_new(output, 5), is_new(output, 6)) == (False, True)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_new(output, 0)


def test_replica_compaction_does_not_restore_deleted_keys(spark, odd_dir, tmp_path):
    base, feed = staff.read_base_and_feed(spark, odd_dir)
    replica = Replica(spark, tmp_path, KEY, compact_after=2)
    replica.seed(base)
    assert to_multiset(replica.read().drop("record_id")) == to_multiset(base)
    for batch_date in reversed(batch_dates(feed)):
        replica.records.merge(
            replica.conformed(feed.filter(F.col("batch_date") == batch_date))
        )
    assert len(replica.records.table.latest().folders) <= 2
    assert to_multiset(replica.read()) == get_expected_rows(odd_dir, "stream_upsert")


def test_snapshot_is_compared_only_when_complete(spark, table, tmp_path):
    schema = "k int, v string, snapshot_date date"
    landing = SnapshotLanding(spark, str(tmp_path / "landing"), schema)
    watcher = SnapshotWatcher(spark, str(tmp_path / "output"), ["k"], landing)
    landing.upload(
        table(schema, (1, "a", FEB), (2, "a", FEB), (3, "a", FEB), (1, "a", MAR))
    )
    landing.announce(FEB)
    watcher.catch_up(landing.announcements())
    assert to_multiset(watcher.result()) == to_multiset([(FEB, 3, 0, 0, 0)])

    landing.upload(table(schema, (2, "b", MAR), (4, "a", MAR)))
    landing.announce(MAR)
    with crash_before_publish("/counts/"):
        watcher.catch_up(landing.announcements())
    watcher.catch_up(landing.announcements())
    assert to_multiset(watcher.result()) == to_multiset(
        [(FEB, 3, 0, 0, 0), (MAR, 1, 1, 1, 1)]
    )
    expected_changes = [(MAR, 2, "b", "U"), (MAR, 3, None, "D"), (MAR, 4, "a", "I")]
    assert to_multiset(watcher.audit.read(partitions=[MAR])) == to_multiset(
        expected_changes
    )

    landing.announce(JAN)
    with pytest.raises(Exception, match="announced after"):
        watcher.catch_up(landing.announcements())
