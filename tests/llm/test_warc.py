"""Tests for WARC archives: round trips, random access and bundle compatibility with other tools."""

from __future__ import annotations

import re
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from snapdiff.llm import queries
from snapdiff.llm.statements import ARCHIVED_PAGES_SQL
from snapdiff.llm.warc import read_archive, write_archive
from tests.helpers import to_multiset, run_duckdb_query
from tests.llm.helpers import line, with_clashing_columns

ROWS = [(n, f"https://example.com/{n}", f"<p>é {line(n, 100)}</p>") for n in range(300)]


@pytest.fixture
def pages(table):
    return lambda *rows: table("page_id bigint, url string, html string", *rows)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web archive"


def test_pages_round_trip_and_bundles_are_standard_seekable_zstd(spark, pages, folder):
    captured_at = datetime(2025, 6, 1, tzinfo=timezone.utc)
    size_options = {"frame_bytes": 5000, "bundle_bytes": 20_000}
    index = write_archive(
        pages(*ROWS), str(folder), captured_at=captured_at, **size_options
    ).collect()
    assert to_multiset(
        read_archive(spark, str(folder)).selectExpr("page_id", "url", "string(payload)")
    ) == to_multiset(ROWS)
    assert len({entry.bundle for entry in index}) > 3

    entries = [entry for entry in index if entry.bundle == index[0].bundle]
    compressed = (folder / "bundles" / index[0].bundle).read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    num_frames, flags, magic = struct.unpack("<IBI", compressed[-9:])
    frame_sizes = [
        size
        for _, size in struct.iter_unpack("<II", compressed[-9 - 8 * num_frames : -9])
    ]
    assert (flags, magic, sum(frame_sizes)) == (
        0,
        0x8F92EAB1,
        len(decompressed),
    ) and 1 < num_frames < len(entries)
    record_offsets = [
        match.start()
        for match in re.finditer(rb"WARC/1\.1\r\nWARC-Type: response\r\n", decompressed)
    ]
    assert record_offsets == [
        sum(frame_sizes[: entry.frame]) + entry.offset for entry in entries
    ]
    assert decompressed.count(b"WARC-Date: 2025-06-01T00:00:00Z\r\n") == len(entries)


def test_lookup_reads_only_target_frame_and_full_scan_detects_corruption(
    spark, pages, table, folder
):
    index = write_archive(
        pages(*ROWS).coalesce(1), str(folder), frame_bytes=5000
    ).collect()
    bundle_path = folder / "bundles" / index[0].bundle
    # Deliberately corrupt the first frame.
    bundle_path.write_bytes(
        bundle_path.read_bytes()[:100] + b"damage" + bundle_path.read_bytes()[106:]
    )
    record_ids_df = table(
        "record_id string",
        (index[-1].record_id,),
        (index[-1].record_id,),
        ("absent",),
        (None,),
    )
    result_df = read_archive(spark, str(folder), record_ids_df)
    assert to_multiset(
        result_df.selectExpr("page_id", "url", "string(payload)")
    ) == to_multiset(ROWS[-1:])
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(folder)).collect()


def test_deduplicates_payloads_unless_below_min_revisit_bytes(
    spark, pages, folder, at_either_size
):
    rows = [(n, "u", "a common page") for n in (5, 3, 9, 4)] + [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
    ]
    write_archive(pages(*rows), str(folder), min_revisit_bytes=5)
    records = {row.page_id: row for row in read_archive(spark, str(folder)).collect()}
    assert {n: row.refers_to for n, row in records.items()} == {
        1: None,
        2: None,
        3: None,
        4: 3,
        5: 3,
        9: 3,
    }
    assert (records[9].record_type, records[9].payload, records[9].payload_bytes) == (
        "revisit",
        None,
        13,
    )
    assert (records[9].refers_to_record, records[9].payload_digest) == (
        records[3].record_id,
        records[3].payload_digest,
    )


def test_handles_edge_case_rows(spark, pages, folder):
    # The second page is crafted to mimic WARC headers and record boundaries.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_text = line("long", 300_000)
    rows = [
        (0, None, None),
        (1, "a\r\nWARC-Type: x", fake_record),
        (None, "", ""),
        (2, "u", long_text),
        (2, "u", long_text),
    ]
    write_archive(with_clashing_columns(pages(*rows)), str(folder))
    result_df = read_archive(spark, str(folder)).selectExpr(
        "page_id", "url", "string(payload)", "refers_to"
    )
    expected = [
        (0, None, "", None),
        (1, "a%0D%0AWARC-Type:%20x", fake_record, None),
        (None, None, None, 0),
    ]
    assert to_multiset(result_df) == to_multiset(
        expected + [(2, "u", long_text, None)] * 2
    )
    with pytest.raises(FileExistsError):
        write_archive(pages(), str(folder))


def test_archived_pages_matches_reference_sql(spark, corpus_dir):
    assert to_multiset(queries.archived_pages(spark, corpus_dir)) == to_multiset(
        run_duckdb_query(corpus_dir, ARCHIVED_PAGES_SQL)
    )
