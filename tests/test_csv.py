"""Tests for CSV snapshots. The malformed lines are synthetic and deliberately corrupted."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from snapdiff.jobs.csv_audit import run_csv_audit, run_declared_csv_audit
from snapdiff.sources.csv_files import read_csv_snapshots, read_fields, write_lines
from snapdiff.sources.csv_lines import check_lines
from tests.helpers import to_multiset, get_physical_plan, override_conf


@pytest.fixture
def csv_files(tmp_path):
    """Provide a function that writes two CSV snapshots and returns their paths plus an output directory path."""

    def write_snapshots(prev: list[str], curr: list[str]) -> tuple[str, str, str]:
        for name, lines in (("prev.csv", prev), ("curr.csv", curr)):
            (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return (
            str(tmp_path / "prev.csv"),
            str(tmp_path / "curr.csv"),
            str(tmp_path / "output"),
        )

    return write_snapshots


def test_infers_types_from_both_files_and_ignores_number_formatting(spark, csv_files):
    prev = ["id,amount,code", "003,100,001", "1,5,002", "2,,001", "", "9,1,x"]
    curr = [
        "code,id,amount",
        "001,3,100.00",
        "002,1,5.5",
        "1,2,",
        '"a \\"b\\", c",4,7,surplus',
        "short",
    ]
    result = run_csv_audit(spark, *csv_files(prev, curr), ["id"])
    assert (result.prev_rows, result.curr_rows) == (4, 5)
    assert [row[:4] for row in result.audit.collect()] == [
        (None, "short", None, "I"),
        (1, "002", Decimal("5.5"), "U"),
        (2, "1", None, "U"),
        (3, "001", 100, "NC"),
        (4, 'a "b", c', 7, "I"),
    ]
    assert [df.count() for df in result.changes] == [2, 2, 1]


def test_compares_arbitrary_precision_numbers_exactly(spark, csv_files):
    digits_25, digits_45 = "9" * 25, "9" * 45
    prev = [
        "id,a,b",
        f"1,{digits_25},{digits_45}",
        f"2,{digits_25}0,{digits_45}",
        f"3,{digits_25},{digits_45}0",
    ]
    curr = [
        "id,a,b",
        f"1,0{digits_25}.0,+{digits_45}.0",
        f"2,{digits_25}1,{digits_45}",
        f"3,{digits_25},{digits_45}1",
    ]
    audit_df = run_csv_audit(spark, *csv_files(prev, curr), ["id"]).audit
    assert to_multiset(audit_df.select("id", "cdc_flag")) == to_multiset(
        [(1, "NC"), (2, "U"), (3, "U")]
    )


@pytest.mark.parametrize("nothing", [[], ["emp_id,name"]])
def test_empty_previous_file_yields_only_inserts(spark, csv_files, nothing):
    result = run_csv_audit(spark, *csv_files(nothing, ["emp_id,name", "1,x"]))
    assert (result.prev_rows, to_multiset(result.audit)) == (
        0,
        to_multiset([(1, "x", "I")]),
    )


def test_rejects_missing_keys_or_columns_before_writing(spark, csv_files):
    prev_path, curr_path, output_dir = csv_files(["id", "1"], ["id", "1"])
    with pytest.raises(ValueError, match="missing key columns"):
        run_csv_audit(spark, prev_path, curr_path, output_dir)
    with pytest.raises(ValueError, match="non-empty"):
        run_declared_csv_audit(
            spark, prev_path, curr_path, output_dir, [], StructType.fromDDL("id int")
        )
    with pytest.raises(ValueError, match="lacks declared columns"):
        run_declared_csv_audit(
            spark,
            prev_path,
            curr_path,
            output_dir,
            ["id"],
            StructType.fromDDL("id int, name string"),
        )
    assert not Path(output_dir).exists()


def test_rejects_mismatched_headers_within_snapshot(spark, csv_files, tmp_path):
    csv_files(["a,b", "1,2"], ["b,a", "2,1"])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_snapshots(spark, str(tmp_path), str(tmp_path), ["a"])


def test_quarantines_lines_violating_declared_schema(spark, csv_files):
    prev = ["id,day", "1,2025-06-01", "2,2025-06-01", "x,2025-06-01"]
    curr = ["day,id", "2025-06-01,01", "2025-13-01,2", "", "2025-06-01"]
    result = run_declared_csv_audit(
        spark, *csv_files(prev, curr), ["id"], StructType.fromDDL("id int, day date")
    )
    assert to_multiset(result.audit) == to_multiset([(1, date(2025, 6, 1), "NC")])
    assert to_multiset(
        result.quarantine.select("side", "line", "reason", "bad_column")
    ) == to_multiset(
        [
            ("prev", "x,2025-06-01", "bad_number", "id"),
            ("curr", "2025-13-01,2", "bad_value", "day"),
            ("curr", "2025-06-01", "field_count", None),
        ]
    )


def test_compares_declared_doubles_without_precision_loss(spark, csv_files):
    prev = ["id,bonus", "1,9007199254740992", "2,-0.0", f"3,0.{'1' * 40}"]
    curr = ["id,bonus", "1,9007199254740993", "2,+00", f"3,0.{'1' * 41}"]
    result = run_declared_csv_audit(
        spark,
        *csv_files(prev, curr),
        ["id"],
        StructType.fromDDL("id int, bonus double"),
    )
    assert to_multiset(result.audit) == to_multiset(
        [(1, 2.0**53, "U"), (2, 0.0, "NC"), (3, 1 / 9, "U")]
    )


def test_treats_only_first_line_as_header(spark, csv_files):
    prev, curr = ["id,name"], [
        "id,name",
        "id,name",
        '"1","a \\"b\\", c"',
        "#2,x",
        "id,name",
    ]
    result = run_declared_csv_audit(
        spark, *csv_files(prev, curr), ["id"], StructType.fromDDL("id int, name string")
    )
    assert to_multiset(result.audit) == to_multiset([(1, 'a "b", c', "I")])
    assert to_multiset(result.quarantine.select("line", "reason")) == {
        ("id,name", "bad_number"): 2,
        ("#2,x", "bad_number"): 1,
    }


def test_parses_files_once_and_writes_ordered_audit_sorted_by_key(spark, csv_files):
    prev_path, curr_path, output_dir = csv_files(
        ["id,v", "10,a", "2,a"], ["id,v", "10,a", "7,a", "2,b"]
    )
    assert "FileScan csv" not in get_physical_plan(
        read_csv_snapshots(spark, prev_path, curr_path, ["id"]).curr
    )
    run_csv_audit(spark, prev_path, curr_path, output_dir, ["id"], ordered=True)
    written_rows = [
        row
        for file in sorted(Path(output_dir).glob("part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["id"], row["cdc_flag"]) for row in written_rows] == [
        (2, "U"),
        (7, "I"),
        (10, "NC"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_reports_first_validation_error_per_line(spark, table, ansi):
    expected_errors = {
        '-9223372036854775808,"x,y",+1.50': (None, None),
        ",,": (None, None),
        '"7","",""': (None, None),
        "9223372036854775808,x,oops": ("bad_number", "n"),
        "1.0,x,1": ("bad_number", "n"),
        " 1,x,1": ("bad_number", "n"),
        "1,x,1.": ("bad_number", "x"),
        "1,x,NaN": ("bad_number", "x"),
        "1,x,9223372036854775808.5": ("bad_number", "x"),
        "oops,x": ("field_count", None),
        "1,x,1,": ("field_count", None),
    }
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        checked_df = check_lines(
            table("line string", *zip(expected_errors)),
            StructType.fromDDL("n bigint, t string, x double"),
        )
        assert {
            row.line: (row.reason, row.bad_column) for row in checked_df.collect()
        } == expected_errors


def test_lines_round_trip_across_multiple_files(spark, tmp_path):
    lines_df = spark.range(100, numPartitions=4).selectExpr("concat(id, ', x') AS line")
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        write_lines(lines_df, "id,name", str(tmp_path / "lines"))
    assert to_multiset(read_fields(spark, str(tmp_path / "lines"))) == to_multiset(
        (str(i), " x") for i in range(100)
    )
