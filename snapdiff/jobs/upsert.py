"""Upsert incremental batches into a stored snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.labels import FLAG
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.merging import upsert
from snapdiff.operators.pairing import ambiguous_keys, rejected_rows, unambiguous_rows
from snapdiff.operators.validation import (
    check_comparison,
    check_reserved_columns,
    check_keys,
)
from snapdiff.sources.scratch import materialize
from snapdiff.sources.versioned import VersionedTable


class UpsertTarget:
    """Maintains the target table in ``path/table`` and each merge's rejected rows in ``path/quarantine``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = VersionedTable(spark, f"{path}/table")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", ["run_id"])
        self._keys = keys

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it already exists."""
        check_keys(self._keys, snapshot=snapshot)
        check_reserved_columns(snapshot, "reason", "run_id")
        if not self.table.exists():
            self.table.overwrite(snapshot.withColumn(FLAG, F.lit(None).cast("string")))

    def merge(self, increment_df: DataFrame, run_id: str) -> DataFrame:
        """Upsert an increment and return the stored table. The merge is idempotent.

        Identical rows are deduplicated. Rows with a null key, or conflicting rows for one key, are quarantined.
        """
        target_df, keys = self.table.read(), self._keys
        check_comparison(target_df.drop(FLAG), increment_df, keys)
        increment_df = conform_to_schema(increment_df, target_df.drop(FLAG).schema)
        rejected_df = rejected_rows(
            increment_df, keys, materialize(ambiguous_keys(increment_df, keys))
        )
        self.quarantine.replace_partitions(
            rejected_df.withColumn("run_id", F.lit(run_id)), [run_id]
        )
        self.table.overwrite(
            upsert(target_df, unambiguous_rows(increment_df, keys), keys)
        )
        return self.table.read()
