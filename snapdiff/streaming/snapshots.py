"""Stream full snapshots and diff each against its predecessor once it is complete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.labels import UNCHANGED, has_flag
from snapdiff.operators.archive import SNAPSHOT_DATE, Archive, count_changes, on_dates
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.inline import inline_table
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.base import StreamJob

_COUNTS_SCHEMA = "snapshot_date date, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


class SnapshotLanding:
    """A landing directory for snapshots.

    The producer writes a snapshot's files to ``data/snapshot_date=<date>`` and then creates the ready
    marker ``ready/<date>.json``. Snapshots without a marker are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._data = HadoopPath(spark, path) / "data"
        self._ready = HadoopPath(spark, path) / "ready"

    def deliver(self, archive: Archive) -> None:
        """Write snapshots and mark them as ready."""
        self.upload(archive.rows)
        for snapshot_date in archive.dates:
            self.announce(snapshot_date)

    def upload(self, df: DataFrame) -> None:
        """Append data files to snapshots that are not yet marked as ready."""
        df.write.mode("append").partitionBy(SNAPSHOT_DATE).parquet(self._data.path)

    def announce(self, snapshot_date: date) -> None:
        """Write the ready marker for a complete snapshot."""
        (self._ready / f"{snapshot_date}.json").create_json(
            {SNAPSHOT_DATE: str(snapshot_date)}
        )

    def announcements(self) -> DataFrame:
        """Return a stream of the snapshot dates marked as ready."""
        self._ready.make_folder()
        return self._spark.readStream.schema(f"{SNAPSHOT_DATE} date").json(
            self._ready.path, multiLine=True
        )

    def read(self, dates: Sequence[date]) -> DataFrame:
        """Read the snapshots for the given dates."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._data.path)
            .filter(on_dates(dates))
        )


class SnapshotWatcher(StreamJob):
    """Append each snapshot's changed rows to ``output_dir/audit`` and its change counts to ``output_dir/counts``.

    Use :meth:`SnapshotLanding.announcements` as the input stream. Snapshots in the same micro-batch are
    processed in a single pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str],
        landing: SnapshotLanding,
    ):
        super().__init__(output_dir)
        self.audit = VersionedTable(spark, f"{output_dir}/audit", [SNAPSHOT_DATE])
        self._counts = VersionedTable(spark, f"{output_dir}/counts")
        self._spark = spark
        self._keys = keys
        self._landing = landing

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_dates = [
            date.fromisoformat(day) for day in self._counts.notes.get("dates", [])
        ]
        new_dates = sorted(
            {day for (day,) in batch_df.collect()}.difference(processed_dates)
        )
        if not new_dates:
            return
        if processed_dates and new_dates[0] < processed_dates[-1]:
            raise ValueError(
                f"the snapshot of {new_dates[0]} was announced after that of {processed_dates[-1]}"
            )
        required_dates = [*processed_dates[-1:], *new_dates]
        audit_df = Archive(
            self._landing.read(required_dates), self._keys, required_dates
        ).audit(new_dates)
        self.audit.replace_partitions(audit_df.filter(~has_flag(UNCHANGED)), new_dates)
        count_rows, key_count = self._figures(new_dates)
        counts_df = inline_table(self._spark, count_rows, _COUNTS_SCHEMA).coalesce(1)
        self._counts.append(
            counts_df,
            dates=[str(day) for day in processed_dates + new_dates],
            key_count=key_count,
        )

    def result(self) -> DataFrame:
        return self._counts.read(if_missing=StructType.fromDDL(_COUNTS_SCHEMA))

    def _figures(self, dates: Sequence[date]) -> tuple[list[tuple], int]:
        """Return change counts for new snapshots and the last one's key count, reading only their stored changes.

        The unchanged count is the previous snapshot's key count minus the updated and deleted keys.
        """
        counts_by_date = {
            day: counts
            for day, *counts, _ in count_changes(
                self.audit.read(partitions=dates)
            ).collect()
        }
        count_rows = []
        key_count = self._counts.notes.get("key_count", 0)
        for day in dates:
            inserted, updated, deleted = counts_by_date.get(day, (0, 0, 0))
            count_rows.append(
                (day, inserted, updated, deleted, key_count - updated - deleted)
            )
            key_count += inserted - deleted
        return count_rows, key_count
