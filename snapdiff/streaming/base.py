"""Shared streaming components: the file source, deduplication and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapdiff.operators.feed import batch_dates, deduplicate_records
from snapdiff.sources.replica import COMPACT_AFTER
from snapdiff.sources.versioned import VersionedTable, get_partition_value


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(landing_dir)


def is_new(table: VersionedTable, batch_id: int) -> bool:
    """Return True if this micro-batch is not in the table yet, based on the batch ID committed with the data."""
    last_batch_id = table.notes.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.location} is at micro-batch {last_batch_id}, but the stream's checkpoint at {batch_id}"
        )
    return last_batch_id < batch_id


def append_with_compaction(
    table: VersionedTable,
    df: DataFrame,
    compact_fn: Callable[[DataFrame], DataFrame],
    **notes,
) -> None:
    """Append rows, compacting any fragmented partitions together with them using ``compact_fn``."""
    fragment_counts = Counter(map(get_partition_value, table.latest().folders))
    partitions_to_compact = [
        partition
        for partition, count in fragment_counts.items()
        if count >= COMPACT_AFTER
    ]
    if partitions_to_compact:
        df = compact_fn(df.unionByName(table.read(partitions=partitions_to_compact)))
    table.replace_partitions(df, partitions_to_compact, **notes)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and output tables in one directory."""

    def __init__(self, output_dir: str):
        self._checkpoint = f"{output_dir}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Run any setup needed before the first micro-batch and return the stream to process."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far. At least one micro-batch must have been processed."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If it is omitted, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream).writeStream.foreachBatch(self.apply)
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()


class DeduplicatedRecordStream(StreamJob):
    """A streaming job that processes each feed record once, regardless of duplicate or late delivery.

    Processed record IDs are stored in ``output_dir/seen``, partitioned by batch date. Duplicates share
    that date, so a micro-batch reads only the partitions for its own dates, which usually do not exist yet.

    Streaming ``dropDuplicates`` is unsuitable: its watermark drops records from late-arriving files, and
    it shuffles all duplicates of a record to one task without partial aggregation.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir)
        self._seen = VersionedTable(spark, f"{output_dir}/seen", ["batch_date"])

    @abstractmethod
    def take(self, records: DataFrame, batch_id: int) -> None:
        """Process records not seen in any earlier micro-batch. They are already deduplicated and cached."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new(self._seen, batch_id):
            return
        with cached(deduplicate_records(batch_df)) as deduplicated_df:
            seen_dates = self._seen.partitions()
            overlap_dates = (
                [day for day in batch_dates(deduplicated_df) if str(day) in seen_dates]
                if seen_dates
                else []
            )
            if not overlap_dates:
                self._take_once(deduplicated_df, batch_id)
                return
            seen_ids_df = self._seen.read(partitions=overlap_dates).select("record_id")
            with cached(
                deduplicated_df.join(seen_ids_df, "record_id", "left_anti")
            ) as unseen_df:
                self._take_once(unseen_df, batch_id)

    def _take_once(self, records: DataFrame, batch_id: int) -> None:
        self.take(records, batch_id)
        append_with_compaction(
            self._seen,
            records.select("record_id", "batch_date"),
            DataFrame.distinct,
            batch_id=batch_id,
        )
