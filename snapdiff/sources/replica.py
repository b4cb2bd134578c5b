"""Persistent change feed state: the latest record per key, optionally on top of a base snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.digest import DIGEST_COLUMN
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.feed import (
    ENVELOPE_COLUMNS,
    fingerprinted,
    latest_records,
    payload,
    replay,
)
from snapdiff.operators.validation import check_comparison
from snapdiff.sources.versioned import VersionedTable

COMPACT_AFTER = 16


class LatestRecordStore:
    """Store the latest record per key, including tombstones so a late upsert cannot restore a deleted key.

    The store is merge-on-read: a merge appends only the latest incoming record per key, and readers
    resolve duplicates. Merge cost therefore scales with the size of the increment. The appended data
    is compacted every ``compact_after`` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        self.table = VersionedTable(spark, path)
        self.keys = list(keys)
        self._compact_after = compact_after

    def candidates(self, template_df: DataFrame) -> DataFrame:
        """Return all stored records, including superseded ones that have not been compacted yet.

        Before the first merge, return an empty DataFrame with the schema of ``template_df``.
        """
        return self.table.read(if_missing=template_df.schema)

    def merge(self, records: DataFrame, **notes) -> None:
        """Upsert records. The operation is idempotent and independent of arrival order."""
        if len(self.table.latest().folders) < self._compact_after:
            self.table.append(latest_records(records, self.keys), **notes)
        else:
            self.table.overwrite(
                latest_records(self.table.read().unionByName(records), self.keys),
                **notes,
            )


class Replica:
    """A table kept up to date from a change feed. Its base snapshot is written once and never rewritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        self.keys = list(keys)
        self.base = VersionedTable(spark, f"{path}/base")
        self.records = LatestRecordStore(spark, f"{path}/records", keys, compact_after)

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the replica from a snapshot, unless it is already initialized."""
        if not self.base.exists():
            self.base.overwrite(fingerprinted(snapshot, self.keys))

    def conformed(self, feed_df: DataFrame) -> DataFrame:
        """Conform records to the base schema and add fingerprints comparable with the stored ones."""
        base_df = self.base.read().drop(DIGEST_COLUMN)
        check_comparison(base_df, payload(feed_df), self.keys)
        target_schema = StructType(
            [*(feed_df.schema[name] for name in ENVELOPE_COLUMNS), *base_df.schema]
        )
        return fingerprinted(conform_to_schema(feed_df, target_schema), self.keys)

    def read(self) -> DataFrame:
        """Return the current rows with their source ``record_id``, which is null for base snapshot rows."""
        base_df = self.base.read().drop(DIGEST_COLUMN)
        if not self.records.table.exists():
            return base_df.selectExpr("*", "bigint(NULL) AS record_id")
        return replay(base_df, self.records.table.read(), self.keys).drop(
            "batch_date", "changed_at", "is_deleted"
        )
