"""SCD Type 2 history tables, updated incrementally or backfilled with late-arriving snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import date_literal
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.archive import Archive
from snapdiff.operators.history import (
    history_from_archive,
    merge_snapshot,
    period_changes,
    backfill_snapshot,
)
from snapdiff.operators.validation import (
    check_comparison,
    check_reserved_columns,
    check_keys,
)
from snapdiff.sources.versioned import VersionedTable

_VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


class IncrementalHistory:
    """A history table that merges one full snapshot per run.

    Open and closed versions are partitioned separately, so a merge neither reads nor rewrites the closed ones.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = VersionedTable(spark, path, ["is_current"])
        self._keys = keys

    def merge(self, snapshot: DataFrame, snapshot_date: date) -> DataFrame:
        """Close superseded versions, open new ones as of ``snapshot_date``, and return the stored history.

        Merging an already merged date is a no-op. Any other date before the latest raises ``ValueError``.
        """
        check_keys(self._keys, snapshot=snapshot)
        check_reserved_columns(snapshot, *_VALIDITY_COLUMNS)
        merged_dates = self.table.notes.get("dates", [])
        if str(snapshot_date) in merged_dates:
            return self.table.read()
        if merged_dates and str(snapshot_date) < merged_dates[-1]:
            raise ValueError(
                f"the history has moved on to {merged_dates[-1]} and cannot take a snapshot of {snapshot_date}"
            )
        initial_schema = snapshot.selectExpr("*", "date(NULL) AS valid_from").schema
        open_versions = self.table.read(partitions=[True], if_missing=initial_schema)
        stored_values = open_versions.drop(*_VALIDITY_COLUMNS)
        check_comparison(stored_values, snapshot, self._keys)
        versions = merge_snapshot(
            open_versions,
            conform_to_schema(snapshot, stored_values.schema),
            self._keys,
            snapshot_date,
        )
        self.table.replace_partitions(
            versions, [True], dates=[*merged_dates, str(snapshot_date)]
        )
        return self.table.read()


class ArchiveHistory:
    """A history table with numbered versions that tracks its snapshot dates to support backfills."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = VersionedTable(spark, path)
        self._keys = keys

    def build(self, archive: Archive) -> DataFrame:
        """Build the history from a full archive and return the stored table."""
        self.table.overwrite(
            history_from_archive(archive), dates=[str(day) for day in archive.dates]
        )
        return self.table.read()

    def add_snapshot(self, snapshot: DataFrame, snapshot_date: date) -> DataFrame:
        """Merge a late, corrected or new snapshot, and return the versions whose validity periods changed."""
        dates = [date.fromisoformat(day) for day in self.table.notes["dates"]]
        next_date = min((day for day in dates if day > snapshot_date), default=None)
        prev_history = self.table.read()
        updated_history = backfill_snapshot(
            prev_history, snapshot, self._keys, snapshot_date, next_date
        )
        self.table.overwrite(
            updated_history, dates=[str(day) for day in sorted({*dates, snapshot_date})]
        )
        # Only versions that overlap or are adjacent to the snapshot's period can have changed.
        start = date_literal(snapshot_date)
        end = date_literal(next_date or snapshot_date)
        in_range = (F.col("valid_from") <= end) & (
            F.isnull("valid_to") | (F.col("valid_to") >= start)
        )
        return period_changes(
            prev_history.filter(in_range),
            self.table.read().filter(in_range),
            self._keys,
        )
