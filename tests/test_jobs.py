"""Tests for batch job output, crash recovery and idempotency."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from snapdiff.jobs.audit import run_quarantined_audit
from snapdiff.jobs.digest_store import DigestStore
from snapdiff.jobs.folders import write_partitioned, sync_partitions
from snapdiff.jobs.history import IncrementalHistory
from snapdiff.jobs.increments import DailyIncrementLoader, roll_back_batch
from snapdiff.jobs.summary import MaterializedSummary
from snapdiff.jobs.tables import SnapshotSource, TableSpec, run_table_audits
from snapdiff.jobs.upsert import UpsertTarget
from snapdiff.operators.feed import batch_dates, payload, replay
from snapdiff.operators.tally import row_diff
from snapdiff.plans import staff
from snapdiff.sources.versioned import VersionedTable
from tests.helpers import (
    to_multiset,
    override_conf,
    get_expected_rows,
    crash_before_publish,
)

KEY = ["emp_id"]
KEY_VALUE_SCHEMA = "k int, v string"
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))


def test_rows_with_null_or_ambiguous_keys_are_quarantined(table, tmp_path):
    prev_df = table(
        KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "a")
    )
    curr_df = table(KEY_VALUE_SCHEMA, (1, "a"), (1, "a"), (2, "b"), (3, "a"))
    result = run_quarantined_audit(prev_df, curr_df, ["k"], str(tmp_path / "output"))
    assert to_multiset(result.audit) == to_multiset([(2, "b", "U"), (3, "a", "I")])
    ambiguous_rows = [
        (1, value, "ambiguous_key", side)
        for value, side in zip("abaa", ["prev", "prev", "curr", "curr"])
    ]
    assert to_multiset(result.quarantine) == to_multiset(
        [*ambiguous_rows, (None, "a", "null_key", "prev")]
    )


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [([(None, "a")], "null key"), ([(1, "a"), (1, "b")], "ambiguous")],
)
def test_strict_mode_fails_before_any_write(table, tmp_path, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_quarantined_audit(
            table(KEY_VALUE_SCHEMA),
            table(KEY_VALUE_SCHEMA, *rows),
            ["k"],
            str(tmp_path / "output"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_table_audits_validate_all_specs_first_and_resume_after_crash(
    spark, table, stored, tmp_path
):
    prev = SnapshotSource(stored(table(KEY_VALUE_SCHEMA, (1, "a"))))
    curr = SnapshotSource(stored(table(KEY_VALUE_SCHEMA, (1, "b"), (2, "b"))))
    first_spec = TableSpec("first", prev, curr, ["k"])
    second_spec = TableSpec("second", curr, curr, ["k"])
    for invalid_spec in (
        TableSpec("third", prev, curr, ["id"]),
        TableSpec("../up", prev, curr, ["k"]),
        first_spec,
    ):
        with pytest.raises(ValueError):
            run_table_audits(spark, [first_spec, invalid_spec], str(tmp_path))
    assert not list(tmp_path.iterdir())

    with crash_before_publish("log/second"):
        run_table_audits(spark, [first_spec, second_spec], str(tmp_path))
    committed_files = set(tmp_path.glob("audits/first/*/*"))
    log_df = run_table_audits(spark, [first_spec, second_spec], str(tmp_path))
    assert to_multiset(log_df) == to_multiset(
        [("first", 1, 2, 1, 1, 0), ("second", 2, 2, 0, 0, 2)]
    )
    assert committed_files and set(tmp_path.glob("audits/first/*/*")) == committed_files
    audit_dfs = [
        spark.read.parquet(str(tmp_path / "audits" / name))
        for name in ("first", "second")
    ]
    assert (
        len({row.load_timestamp for df in (log_df, *audit_dfs) for row in df.collect()})
        == 1
    )


def test_upsert_is_atomic_and_idempotent(spark, table, tmp_path):
    target = UpsertTarget(spark, str(tmp_path), ["k"])
    target.seed(table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "a"), (None, "a")))
    initial_rows = to_multiset(target.table.read())
    increment_df = table(
        KEY_VALUE_SCHEMA, (1, "b"), (2, "x"), (2, "y"), (3, "a"), (3, "a"), (None, "b")
    )
    with crash_before_publish("/table/"):
        target.merge(increment_df, "monday")
    assert to_multiset(target.table.read()) == initial_rows

    merged_rows = [
        (1, "b", "U"),
        (1, "b", None),
        (2, "a", None),
        (None, "a", None),
        (3, "a", "I"),
    ]
    assert (
        to_multiset(target.merge(increment_df, "monday"))
        == to_multiset(target.merge(increment_df, "monday"))
        == to_multiset(merged_rows)
    )
    rejected_rows = [
        (2, "x", "ambiguous_key"),
        (2, "y", "ambiguous_key"),
        (None, "b", "null_key"),
    ]
    assert to_multiset(target.quarantine.read().drop("run_id")) == to_multiset(
        rejected_rows
    )


@pytest.mark.parametrize("digest", ["xxhash", "sha256"])
def test_digest_store_retains_last_seen_digests_per_key(spark, table, tmp_path, digest):
    store = DigestStore(spark, str(tmp_path), ["k"], digest)
    store.run(table(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "a")), "first")
    second_df = table(KEY_VALUE_SCHEMA, (1, "b"), (1, "c"))
    with crash_before_publish("_versions"):
        store.run(second_df, "second")
    assert (
        to_multiset(store.run(second_df, "second"))
        == to_multiset(store.run(second_df, "second"))
        == to_multiset([(1, "b", "NC"), (1, "c", "U")])
    )
    third_df = table("v string, k int", ("a", 1), ("a", 2))
    assert to_multiset(store.run(third_df, "third")) == to_multiset(
        [("a", 1, "U"), ("a", 2, "NC")]
    )
    assert "v" not in store.table.read().columns
    with pytest.raises(ValueError, match="were made from"):
        store.run(table("k int, v int", (1, 1)), "fourth")


def test_incremental_history_does_not_rewrite_closed_versions(spark, table, tmp_path):
    history = IncrementalHistory(spark, str(tmp_path), ["k"])
    history.merge(table(KEY_VALUE_SCHEMA, (1, "a"), (2, "a"), (3, "a")), JAN)
    february_df = table(KEY_VALUE_SCHEMA, (1, "b"), (3, "x"), (3, "y"))
    merged_rows = to_multiset(history.merge(february_df, FEB))
    assert to_multiset(history.merge(february_df, FEB)) == merged_rows
    closed_files = set(history.table.read(partitions=[False]).inputFiles())

    april_df = table(KEY_VALUE_SCHEMA, (1, "b"), (2, "a"), (3, "a"))
    with crash_before_publish("_versions"):
        history.merge(april_df, APR)
    assert to_multiset(history.table.read()) == merged_rows
    expected_versions = [
        (1, "a", JAN, FEB),
        (1, "b", FEB, None),
        (2, "a", JAN, FEB),
        (2, "a", APR, None),
        (3, "a", JAN, None),
    ]
    assert to_multiset(history.merge(april_df, APR).drop("is_current")) == to_multiset(
        expected_versions
    )
    assert set(history.table.read(partitions=[False]).inputFiles()) == closed_files
    with pytest.raises(ValueError, match="moved on"):
        history.merge(april_df, MAR)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_incremental_history_preserves_schema_and_rejects_incompatible_input(
    spark, table, tmp_path, ansi
):
    history = IncrementalHistory(spark, str(tmp_path), ["k"])
    history.merge(table("k int, v int", (1, 4)), JAN)
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert to_multiset(
            history.merge(table("v string, k bigint", ("4", 1)), FEB)
        ) == to_multiset([(1, 4, JAN, None, True)])
        with pytest.raises(Exception, match="does not fit int"):
            history.merge(table(KEY_VALUE_SCHEMA, (1, "4b")), MAR)
    with pytest.raises(ValueError, match="lacks columns"):
        history.merge(table("k int, v int, w int", (1, 4, 0)), MAR)


def test_daily_loader_resumes_from_first_incomplete_day(spark, odd_dir, tmp_path):
    base_df, feed_df = staff.read_base_and_feed(spark, odd_dir)
    DailyIncrementLoader(spark, str(tmp_path), KEY).state.seed(base_df)
    with crash_before_publish("state/records", after=1):
        DailyIncrementLoader(spark, str(tmp_path), KEY).run(feed_df, days_per_step=2)

    job = DailyIncrementLoader(spark, str(tmp_path), KEY)
    assert job.log().count() == 2
    assert to_multiset(job.run(feed_df, days_per_step=3)) == get_expected_rows(
        odd_dir, "daily_increment_job"
    )
    assert to_multiset(job.state.read()) == get_expected_rows(odd_dir, "stream_upsert")
    assert (
        job.audit.read().count()
        == feed_df.select("emp_id", "batch_date").dropna().distinct().count()
    )
    committed_versions = job.audit.latest(), job.state.records.table.latest()
    job.run(feed_df)
    assert (job.audit.latest(), job.state.records.table.latest()) == committed_versions


@pytest.mark.parametrize("position", [-1, -3])
def test_rollback_matches_replay_without_the_batch(spark, odd_dir, tmp_path, position):
    base_df, feed_df = staff.read_base_and_feed(spark, odd_dir)
    bad_batch_date = batch_dates(feed_df)[position]
    target = VersionedTable(spark, tmp_path / "table")
    corrections = VersionedTable(spark, tmp_path / "corrections")
    target.overwrite(payload(replay(base_df, feed_df, KEY)))
    assert not roll_back_batch(
        target, corrections, base_df, feed_df, KEY, bad_batch_date
    ).isEmpty()
    restored_rows = to_multiset(target.read())
    assert set(restored_rows) == set(
        to_multiset(
            payload(
                replay(
                    base_df, feed_df.filter(F.col("batch_date") != bad_batch_date), KEY
                )
            )
        )
    )
    roll_back_batch(target, corrections, base_df, feed_df, KEY, bad_batch_date)
    assert to_multiset(target.read()) == restored_rows


def test_summary_refresh_handles_removal_of_group_maximum(spark, table, tmp_path):
    schema = "g string, x int"
    prev_df = table(
        schema,
        (None, 9),
        (None, 1),
        ("gone", 1),
        ("tie", 5),
        ("tie", 5),
        ("blank", 3),
        ("same", 1),
    )
    curr_df = table(
        schema, (None, 1), ("new", None), ("tie", 5), ("blank", None), ("same", 1)
    )
    summary = MaterializedSummary(spark, str(tmp_path), ["g"], "x")
    summary.build(prev_df)
    expected = [
        (None, 1, 1, 1, "U"),
        ("tie", 1, 5, 5, "U"),
        ("blank", 1, None, None, "U"),
        ("same", 1, 1, 1, "NC"),
    ]
    expected += [("gone", 0, None, None, "D"), ("new", 1, None, None, "I")]
    for _ in range(2):
        assert to_multiset(
            summary.refresh(row_diff(prev_df, curr_df), curr_df, "monday")
        ) == to_multiset(expected)


def test_sync_rewrites_only_changed_partitions(spark, table, tmp_path):
    target = VersionedTable(spark, tmp_path, ["month"])
    schema = "v int, month date"
    write_partitioned(
        target, table(schema, (1, JAN), (1, FEB), (1, MAR), (1, None), (1, None))
    )
    unchanged_files = target.read(partitions=[JAN]).inputFiles()
    source_df = table(schema, (1, JAN), (2, FEB), (1, APR), (2, None), (2, None))
    with crash_before_publish("_versions"):
        sync_partitions(target, source_df)
    actions = dict(
        sync_partitions(target, source_df).select("month", "action").collect()
    )
    assert actions == {
        JAN: "kept",
        FEB: "rewritten",
        MAR: "dropped",
        APR: "created",
        None: "rewritten",
    }
    assert (
        to_multiset(target.read()) == to_multiset(source_df)
        and target.read(partitions=[JAN]).inputFiles() == unchanged_files
    )
    assert {row.action for row in sync_partitions(target, source_df).collect()} == {
        "kept"
    }
