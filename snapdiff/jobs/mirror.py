"""Mirror a source that sends full snapshots, soft-deleting keys that are no longer present."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.functions.columns import (
    date_literal,
    pack_struct,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import DIGEST_COLUMN, fingerprint
from snapdiff.labels import UNCHANGED, has_flag
from snapdiff.operators.archive import PLACE, SNAPSHOT_DATE, Archive
from snapdiff.sources.versioned import VersionedTable

_METADATA_SCHEMA = (
    "first_seen date, last_changed date, is_deleted boolean, deleted_on date"
)


def sync_mirror(
    mirror: VersionedTable, snapshots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply unprocessed snapshots to the mirror and return the stored table.

    A new snapshot older than one already applied raises ``ValueError``, and nothing is written.
    """
    archive = Archive(snapshots, keys)
    processed_dates = [date.fromisoformat(day) for day in mirror.notes.get("dates", [])]
    source_fields = [snapshots.schema[name] for name in [*keys, *archive.values]]
    schema = StructType([*source_fields, *StructType.fromDDL(_METADATA_SCHEMA)])
    if pending_dates := archive.unseen_dates(processed_dates):
        synced_df = apply_snapshots(
            mirror.read(if_missing=schema), archive.only(pending_dates)
        )
        mirror.overwrite(
            synced_df, dates=[str(day) for day in processed_dates + pending_dates]
        )
    return mirror.read(if_missing=schema)


def apply_snapshots(mirror_df: DataFrame, archive: Archive) -> DataFrame:
    """Aggregate any number of newer snapshots to one row per key, and merge them into the mirror.

    The result has each key's latest values, ``first_seen``, ``last_changed`` (the date of its latest
    insert or update), ``is_deleted`` and ``deleted_on``.
    """
    values = pack_struct(archive.values)
    first_date = date_literal(archive.dates[0])
    # Changes in the first new snapshot are detected below, by comparing against the mirror.
    changed_after_first = (F.col(PLACE) > 1) & ~has_flag(UNCHANGED)
    by_key = archive.trace().groupBy(quote_names(archive.keys))
    updates_df = by_key.agg(
        F.max_by(values, PLACE).alias("__values"),
        F.max_by(DIGEST_COLUMN, PLACE).alias(DIGEST_COLUMN),
        F.min(SNAPSHOT_DATE).alias("__first_seen"),
        F.max(F.when(changed_after_first, F.col(SNAPSHOT_DATE))).alias(
            "__last_changed"
        ),
        archive.date_at(F.max(PLACE) + 1).alias("__deleted_on"),
    )
    is_absent = F.isnull("__values")
    is_unchanged = ~F.col("is_deleted") & (
        fingerprint(get_typed_columns(mirror_df, archive.values))
        == F.col(DIGEST_COLUMN)
    )
    last_changed = F.when(is_absent | is_unchanged, F.col("last_changed")).otherwise(
        first_date
    )
    deleted_on = F.when(is_absent, F.coalesce("deleted_on", first_date)).otherwise(
        F.col("__deleted_on")
    )
    return (
        mirror_df.join(updates_df, archive.keys, "full")
        .withColumn("__latest", F.coalesce("__values", values))
        .select(
            *quote_names(archive.keys),
            "__latest.*",
            F.coalesce("first_seen", "__first_seen").alias("first_seen"),
            F.coalesce("__last_changed", last_changed).alias("last_changed"),
            deleted_on.isNotNull().alias("is_deleted"),
            deleted_on.alias("deleted_on"),
        )
    )
