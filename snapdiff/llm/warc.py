"""Read and write web archives as seekable Zstandard bundles with random access to records.

An archive is a directory. ``bundles/`` contains WARC files, compressed in independent frames with a
trailing seek table. ``index/`` is a Parquet table that maps each record ID to its bundle, frame and
offset within the frame. Grouping records into frames gives far better compression than one frame per
record, and a lookup still decompresses only one frame.

Tasks access the directory through ``pyarrow.fs``, so both Spark and Arrow must support its file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapdiff.llm.batches import iter_chunks, sanitize_utf8
from snapdiff.llm.seekable import SeekableReader, SeekableWriter
from snapdiff.llm.warc_records import format_record, parse_record
from snapdiff.operators.skew import lookup_join
from snapdiff.session import shuffle_partitions
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize

# Minimum number of consecutive frames of a bundle assigned to one read task.
FRAMES_PER_READ = 32

INDEX_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "page_id": "int64",
        "bundle": "string",
        "frame": "int32",
        "offset": "int64",
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
        "refers_to_record": "string",
        "refers_to": "int64",
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest ID becomes a response record and the rest become revisit records.
    Null IDs sort last, and ties are broken by URL. Rows that match on all three columns produce identical records
    with the same record ID. A null or empty URL is read back as null. Other columns are ignored. A page larger
    than ``frame_bytes`` produces an oversized frame, and empty input produces an archive with no bundles.

    Writing the index commits the archive. Orphaned bundles from failed tasks are never indexed or read.
    """
    root = HadoopPath(pages.sparkSession, path)
    root.require_free()
    (root / "bundles").make_folder()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_warc_files, (root / "bundles").uri(), date, frame_bytes, bundle_bytes
    )
    index = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(str(root / "index"))
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index, which maps each record to its bundle, frame and offset."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        str(HadoopPath(spark, path) / "index")
    )


def read_archive(
    spark: SparkSession, path: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered by ``record_id``. Unknown IDs are ignored.

    Only frames containing requested records are fetched. A corrupt frame or payload raises an error.
    """
    index = read_index(spark, path)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    partitioned_index = index.withColumn("run", F.expr(f"frame div {FRAMES_PER_READ}"))
    partitioned_index = partitioned_index.repartition(
        shuffle_partitions(spark), "bundle", "run"
    )
    frames = partitioned_index.groupBy("bundle", "run", "frame").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )
    read_partition = partial(_read_frames, (HadoopPath(spark, path) / "bundles").uri())
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``text`` and its revisit target ``original``, which is null for responses."""
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        sanitize_utf8("url").alias("url"),
        F.coalesce(sanitize_utf8("html"), F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    pages = pages.select(
        F.struct("page_id", "url", _record_id().alias("record_id")).alias("page"),
        "text",
        "digest",
    )
    canonical_page = F.min_by("page", F.struct(F.isnull("page.page_id"), "page"))
    by_digest = pages.where(F.octet_length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        canonical_page.alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(pages, materialize(duplicates.drop("copies")), ["digest"])
    return joined.selectExpr(
        "page",
        "IF(original.record_id != page.record_id, original, NULL) AS original",
        "text",
    )


def _record_id() -> Column:
    """Build a name-based UUID, so that a page's record ID is deterministic across writes."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write_warc_files(
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write bundles and yield their index entries. Unique file names prevent conflicts between task attempts."""
    fs, bundle_dir = FileSystem.from_uri(uri)
    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    for first_row in rows:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        index_entries = []
        with fs.open_output_stream(f"{bundle_dir}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for row in chain([first_row], rows):
                frame, offset = writer.append(
                    format_record(
                        row["page"], row["original"], row["text"].encode(), date
                    )
                )
                index_entries.append(
                    row["page"] | {"bundle": bundle, "frame": frame, "offset": offset}
                )
                if len(index_entries) == 10_000:
                    yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)
                    index_entries = []
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)


def _read_frames(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    rows = (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )
    for bundle, frame_rows in groupby(rows, lambda row: row["bundle"]):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_row in frame_rows:
                content = reader.frame(frame_row["frame"])
                records = [
                    parse_record(content, offset)._asdict()
                    for offset in frame_row["offsets"]
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
