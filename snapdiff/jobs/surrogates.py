"""Load snapshots into a warehouse with gapless surrogate keys that are never changed or reused."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.functions.columns import has_non_null_key, quote_names
from snapdiff.operators.archive import SNAPSHOT_DATE, Archive
from snapdiff.operators.copies import deduplicate
from snapdiff.operators.timeline import preceding_rows_window
from snapdiff.operators.validation import check_reserved_columns
from snapdiff.session import shuffle_partitions
from snapdiff.sources.scratch import materialize_and_count
from snapdiff.sources.versioned import VersionedTable

SURROGATE_KEY = "surrogate_key"
FIRST_SEEN = "first_seen"


class SurrogateKeyLoader:
    """Maintains a ``key_map`` from business keys to surrogate keys, and the keyed ``snapshots``, partitioned by date.

    The map is append-only and committed first, so it contains every surrogate key used by a stored snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.key_map = VersionedTable(spark, f"{path}/key_map")
        self.snapshots = VersionedTable(spark, f"{path}/snapshots", [SNAPSHOT_DATE])
        self._keys = list(keys)

    def load(self, snapshots: DataFrame) -> DataFrame:
        """Load all snapshot dates that are not yet stored in one pass, and return the full stored table.

        Each row gets its ``surrogate_key``, and ``is_new`` is true in the first snapshot that contains its key.
        After each snapshot, surrogate keys range from 1 to the number of keys seen so far. Rows are deduplicated.
        A null key, or a new snapshot older than one already processed, raises ``ValueError`` before anything
        is stored.
        """
        check_reserved_columns(snapshots, SURROGATE_KEY, FIRST_SEEN, "is_new")
        archive = Archive(snapshots, self._keys)
        stored_dates = self.snapshots.partitions()
        pending_archive = archive.only(
            [day for day in archive.dates if str(day) not in stored_dates]
        )
        if pending_archive.dates:
            self._extend_map(pending_archive)
            self.snapshots.append(self._with_numbers(pending_archive))
        return self.snapshots.read(
            if_missing=self._with_numbers(pending_archive).schema
        )

    def _extend_map(self, archive: Archive) -> None:
        processed_dates = [
            date.fromisoformat(day) for day in self.key_map.notes.get("dates", [])
        ]
        dates = [
            str(day) for day in processed_dates + archive.unseen_dates(processed_dates)
        ]
        first_seen_df = archive.rows.groupBy(quote_names(self._keys)).agg(
            F.min(SNAPSHOT_DATE).alias(FIRST_SEEN)
        )
        unmapped_df = first_seen_df.join(
            self._read_map(archive), self._keys, "left_anti"
        )
        new_keys_df, null_key_count = materialize_and_count(
            unmapped_df, ~has_non_null_key(self._keys)
        )
        if null_key_count:
            raise ValueError(
                "the snapshots have rows with a null key, which can get no number"
            )
        max_key = self.key_map.notes.get("highest", 0)
        self.key_map.append(
            _assign_surrogate_keys(new_keys_df, self._keys, max_key),
            highest=max_key + new_keys_df.count(),
            dates=dates,
        )

    def _with_numbers(self, archive: Archive) -> DataFrame:
        """Add surrogate keys. Deduplication leaves at most one row per key and date, so the join has no hot keys."""
        keyed_df = deduplicate(archive.rows, [*self._keys, SNAPSHOT_DATE]).join(
            self._read_map(archive), self._keys
        )
        is_new = (F.col(FIRST_SEEN) == F.col(SNAPSHOT_DATE)).alias("is_new")
        return keyed_df.select(
            SNAPSHOT_DATE,
            *quote_names(self._keys),
            SURROGATE_KEY,
            is_new,
            *quote_names(archive.values),
        )

    def _read_map(self, archive: Archive) -> DataFrame:
        schema = StructType([archive.rows.schema[key] for key in self._keys])
        return self.key_map.read(
            if_missing=schema.add(FIRST_SEEN, "date").add(SURROGATE_KEY, "long")
        )


def _assign_surrogate_keys(
    new_keys_df: DataFrame, keys: Sequence[str], max_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys after ``max_key`` to distinct business keys, earliest date first.

    Each date's keys are hashed into buckets and numbered within each bucket. Only the bucket sizes, one row
    per date and partition, are summed in a single task. The assignment is deterministic across task retries.
    """
    bucket_columns = [FIRST_SEEN, "__lot"]
    bucketed_df = new_keys_df.withColumn(
        "__lot",
        F.pmod(
            F.xxhash64(*quote_names(keys)), shuffle_partitions(new_keys_df.sparkSession)
        ),
    )
    sizes_df = bucketed_df.groupBy(bucket_columns).agg(F.count("*").alias("__size"))
    offsets_df = sizes_df.select(
        *bucket_columns,
        F.zeroifnull(
            F.sum("__size").over(preceding_rows_window([], bucket_columns))
        ).alias("__offset"),
    )
    surrogate_key = (
        F.col("__offset")
        + max_key
        + F.row_number().over(
            Window.partitionBy(bucket_columns).orderBy(quote_names(keys))
        )
    )
    return bucketed_df.join(offsets_df, bucket_columns).select(
        *quote_names(keys), FIRST_SEEN, surrogate_key.alias(SURROGATE_KEY)
    )
