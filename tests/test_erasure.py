"""Tests for erasing data subjects from versioned archive tables."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from snapdiff.jobs.erasure import PersonalDataTable, erase_subjects
from snapdiff.session import BROADCAST_BYTES
from snapdiff.sources.versioned import VersionedTable
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    override_conf,
    crash_before_publish,
)

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
ROWS = [
    (9, 9, JAN),
    (1, 9, JAN),
    (1, 9, JAN),
    (None, 1, JAN),
    (1, 2, FEB),
    (9, None, MAR),
    (None, 9, None),
]
ROWS_AFTER_ERASURE = [
    (1, None, JAN),
    (1, None, JAN),
    (None, 1, JAN),
    (1, 2, FEB),
    (None, None, None),
]


@pytest.fixture
def store(spark, table, tmp_path):
    def create_archive(partition_by=("day",)) -> VersionedTable:
        archive = VersionedTable(spark, tmp_path / "archive", partition_by)
        archive.overwrite(table("k int, boss int, day date", *ROWS))
        return archive

    return create_archive


@pytest.fixture
def erase_nine(spark, table, tmp_path):
    def run_erasure(archive: VersionedTable, id_type: str = "int"):
        ids_df = table(f"id {id_type}", (9,), (9,), (None,))
        receipts = VersionedTable(spark, tmp_path / "receipts")
        return erase_subjects(
            {"staff": PersonalDataTable(archive, "k", ["boss"])},
            ids_df,
            receipts,
            "request",
        ).first()

    return run_erasure


def read_ids_from_files(directory) -> set:
    arrow_tables = [
        pq.ParquetFile(path).read() for path in directory.rglob("*.parquet")
    ]
    return {
        value
        for arrow_table in arrow_tables
        for name in ("k", "boss")
        for value in arrow_table[name].to_pylist()
    }


@pytest.mark.parametrize("partition_by", [["day"], []])
@pytest.mark.parametrize("conf", [{}, LARGE_DATA_CONF | {BROADCAST_BYTES: "1"}])
def test_erasure_removes_rows_and_references_from_all_files(
    spark, store, erase_nine, tmp_path, partition_by, conf
):
    archive = store(partition_by)
    with override_conf(spark, conf):
        assert tuple(erase_nine(archive)) == ("staff", 2, 3, [])
    assert to_multiset(archive.read()) == to_multiset(ROWS_AFTER_ERASURE)
    assert read_ids_from_files(tmp_path / "archive") == {1, 2, None}


@pytest.mark.parametrize("stop_at", ["/archive/", "/receipts/"])
def test_erasure_retry_is_idempotent_and_skips_unaffected_partitions(
    store, erase_nine, tmp_path, stop_at
):
    archive = store()
    unaffected_files = set(tmp_path.glob(f"archive/*/day={FEB}/*"))
    with crash_before_publish(stop_at):
        erase_nine(archive)
    assert (
        tuple(erase_nine(archive)) == tuple(erase_nine(archive)) == ("staff", 2, 3, [])
    )
    assert (
        to_multiset(archive.read()) == to_multiset(ROWS_AFTER_ERASURE)
        and archive.latest().number == 2
    )
    assert (
        unaffected_files
        and set(tmp_path.glob(f"archive/*/day={FEB}/*")) == unaffected_files
    )


def test_files_from_previous_run_are_reported_not_deleted(
    spark, store, erase_nine, tmp_path
):
    store()
    existing_files = set(tmp_path.rglob("*.parquet"))
    reopened = VersionedTable.open(spark, tmp_path / "archive")
    reported_folders = erase_nine(reopened).folders_to_remove
    assert to_multiset(reopened.read()) == to_multiset(ROWS_AFTER_ERASURE)
    assert existing_files <= set(tmp_path.rglob("*.parquet"))
    assert set(reported_folders) == {
        str(folder)
        for folder in tmp_path.glob("archive/*/day=*")
        if 9 in read_ids_from_files(folder)
    }


def test_open_rejects_table_with_missing_partition_metadata(spark, store, tmp_path):
    store()
    v1_path, v2_path = (
        tmp_path / f"archive/_versions/{version:010d}.json" for version in (1, 2)
    )
    v2_path.write_text(
        json.dumps(json.loads(v1_path.read_text()) | {"number": 2, "partition_by": []})
    )
    with pytest.raises(ValueError, match="does not record"):
        VersionedTable.open(spark, tmp_path / "archive")


def test_erasure_rejects_mismatched_id_type(store, erase_nine):
    with pytest.raises(ValueError, match="of the type"):
        erase_nine(store(), "double")
