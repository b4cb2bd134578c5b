"""Tests for partitioned and sorted audit output, JSON events, versioned tables and scratch storage."""

from __future__ import annotations

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from snapdiff import Comparison, run_audit, split_audit
from snapdiff.operators.tally import row_diff
from snapdiff.plans import staff
from snapdiff.sources.audit import write_ordered_audit
from snapdiff.sources.events import change_events, write_events
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize, new_scratch_path
from snapdiff.sources.versioned import VersionedTable
from tests.helpers import to_multiset, override_conf, crash_before_publish
from tests.odd_staff import generate_edge_case_rows, write_tables


def test_audit_is_partitioned_by_cdc_flag_and_replaced_only_on_request(
    spark, table, stored, tmp_path
):
    prev = stored(table("k int, v int", (1, 1), (2, 2)))
    curr = stored(table("k int, v int", (1, 1), (2, 3), (3, 3)))
    output = tmp_path / "audit"
    audit = run_audit(spark, prev, curr, ["k"], str(output))
    assert sorted(path.name for path in output.glob("*=*")) == [
        "cdc_flag=I",
        "cdc_flag=NC",
        "cdc_flag=U",
    ]
    assert [to_multiset(df) for df in split_audit(audit)] == [
        to_multiset([(3, 3, "I")]),
        to_multiset([(2, 3, "U")]),
        to_multiset([(1, 1, "NC")]),
    ]

    with pytest.raises(FileExistsError):
        run_audit(spark, prev, prev, ["k"], str(output))
    assert to_multiset(
        run_audit(spark, prev, prev, ["k"], str(output), replace=True)
    ) == to_multiset([(1, 1, "NC"), (2, 2, "NC")])
    assert len(list(tmp_path.glob(".audit.replaced-*/cdc_flag=*"))) == 3


def test_failed_overwrite_preserves_existing_audit(spark, table, tmp_path):
    df = table("k int", (1,))
    write_ordered_audit(Comparison(df, df, ["k"]).audit(), ["k"], tmp_path / "audit")
    failing_df = spark.range(1).selectExpr("int(raise_error('lost')) AS k")
    with pytest.raises(Exception, match="lost"):
        write_ordered_audit(
            Comparison(df, failing_df, ["k"]).audit(),
            ["k"],
            tmp_path / "audit",
            replace=True,
        )
    assert to_multiset(spark.read.parquet(str(tmp_path / "audit"))) == to_multiset(
        [(1, "NC")]
    )


def test_ordered_audit_is_globally_sorted_across_files(spark, tmp_path):
    curr = spark.range(500).selectExpr("nullif(id * 7919 % 101, 5) AS k", "id % 2 AS v")
    audit = Comparison(
        spark.range(50).selectExpr("id AS k", "0L AS v"), curr, ["k"]
    ).audit()
    with override_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "60",
        },
    ):
        numbered_df = write_ordered_audit(audit, ["k"], tmp_path / "audit")
    files = sorted((tmp_path / "audit").glob("*.parquet"))
    written_rows = [
        (row["k"], row["cdc_flag"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 8 and written_rows == sorted(
        written_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert to_multiset(numbered_df.select("row_no", "k", "cdc_flag")) == to_multiset(
        (n, *row) for n, row in enumerate(written_rows, 1)
    )


def test_event_json_round_trip_preserves_all_data_types(spark, data_root, tmp_path):
    data_dir = str(
        write_tables(tmp_path, data_root / "sf0.001", generate_edge_case_rows(seed=2))
    )
    events = change_events(
        *staff.snapshots(spark, data_dir, "profiles")[::-1], ["emp_id"]
    )
    with override_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        round_trip_df = write_events(events, tmp_path / "events")
        assert round_trip_df.count() > 20 and row_diff(events, round_trip_df).isEmpty()
    line = next((tmp_path / "events").glob("*.json")).read_text().splitlines()[0]
    assert list(json.loads(line)) == [
        "key",
        "cdc_flag",
        "before",
        "after",
        "load_timestamp",
    ]


def test_versioned_table_commits_atomically(spark, table, tmp_path):
    target = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        target.read()
    target.overwrite(table("k int", (1,)), step=1, source="first")
    first_version_df = target.read()
    with crash_before_publish("_versions"):
        target.overwrite(table("k int", (2,)), step=2)
    assert (
        to_multiset(target.read()),
        target.notes["step"],
        len(target.unused_folders()),
    ) == (to_multiset([(1,)]), 1, 1)

    VersionedTable(spark, tmp_path).append(table("k int", (3,)), step=3)
    assert (to_multiset(target.read()), target.notes) == (
        to_multiset([(1,), (3,)]),
        {"step": 3, "source": "first"},
    )
    assert (
        to_multiset(first_version_df)
        == to_multiset(target.read(1))
        == to_multiset([(1,)])
    )
    with pytest.raises(ValueError, match="columns and types"):
        target.append(table("k string", ("4",)))


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = HadoopPath(spark, tmp_path) / "version.json"
    path.create_json({"writer": "first"})
    with pytest.raises(FileExistsError):
        path.create_json({"writer": "second"})
    assert path.read_json() == {"writer": "first"}


@pytest.mark.parametrize(
    ("kind", "retired", "kept"),
    [
        ("string", "a=b/c %", "d"),
        ("date", None, date(2025, 6, 1)),
        ("boolean", True, False),
        ("int", -1, None),
    ],
)
def test_partitions_are_replaced_and_read_by_value(
    spark, table, tmp_path, kind, retired, kept
):
    target = VersionedTable(spark, tmp_path, ["part"])
    schema = f"part {kind}, v int"
    target.overwrite(table(schema, (retired, 1), (kept, 2)))
    target.replace_partitions(table(schema, (retired, 3)), [retired])
    assert to_multiset(target.read()) == to_multiset([(retired, 3), (kept, 2)])
    assert to_multiset(target.read(partitions=[kept])) == to_multiset([(kept, 2)])


def test_materialize_writes_to_checkpoint_dir(spark, table):
    checkpoint_dir = (
        new_scratch_path(spark, "probe")
        .partition("/snapdiff/")[0]
        .removeprefix("file:")
    )
    df = materialize(table("k int", (1,)))
    assert to_multiset(df) == to_multiset([(1,)]) and all(
        checkpoint_dir in path for path in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
