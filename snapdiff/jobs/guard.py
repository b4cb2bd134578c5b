"""Publish the changes between snapshots, rejecting any snapshot that appears truncated."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from snapdiff.labels import UNCHANGED, has_flag
from snapdiff.operators.archive import SNAPSHOT_DATE, Archive, count_changes
from snapdiff.sources.inline import inline_table
from snapdiff.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_VERDICT_SCHEMA = "snapshot_date date, base_date date, inserted bigint, updated bigint, deleted bigint, accepted boolean"


class SnapshotVerdict(NamedTuple):
    """Whether a snapshot was accepted, and its change counts relative to the base snapshot."""

    snapshot_date: date
    base_date: date | None
    inserted: int
    updated: int
    deleted: int
    accepted: bool


def publish_validated_changes(
    archive: Archive, output: str, max_deleted_percent: float
) -> DataFrame:
    """Validate unprocessed snapshots, publish the accepted changes, and return all verdicts so far.

    Changed rows of accepted snapshots are written to ``output/changes``, then one row per snapshot to
    ``output/verdicts``. If a run fails between the two writes, the retry overwrites the same date partitions.
    A new snapshot older than one already validated raises ``ValueError``, and nothing is written.
    """
    spark = archive.rows.sparkSession
    changes_table = VersionedTable(spark, f"{output}/changes", [SNAPSHOT_DATE])
    verdicts_table = VersionedTable(spark, f"{output}/verdicts")
    metadata = verdicts_table.notes
    processed_dates = [date.fromisoformat(day) for day in metadata.get("dates", [])]
    if pending_dates := archive.unseen_dates(processed_dates):
        base_dates = [date.fromisoformat(metadata["last_accepted"])] if metadata else []
        if not set(base_dates) <= set(archive.dates):
            raise ValueError(
                f"the archive lacks the last accepted snapshot, that of {base_dates[0]}"
            )
        verdicts = list(
            validate_snapshots(
                archive.only(base_dates + pending_dates), max_deleted_percent
            )
        )[len(base_dates) :]
        accepted_dates = [
            verdict.snapshot_date for verdict in verdicts if verdict.accepted
        ]
        changes_table.replace_partitions(
            archive.only(base_dates + accepted_dates)
            .audit(accepted_dates)
            .filter(~has_flag(UNCHANGED)),
            pending_dates,
        )
        verdicts_df = inline_table(spark, verdicts, _VERDICT_SCHEMA).coalesce(1)
        verdicts_table.append(
            verdicts_df,
            dates=[str(day) for day in processed_dates + pending_dates],
            last_accepted=str((base_dates + accepted_dates)[-1]),
        )
    return verdicts_table.read(if_missing=StructType.fromDDL(_VERDICT_SCHEMA))


def validate_snapshots(
    archive: Archive, max_deleted_percent: float
) -> Iterator[SnapshotVerdict]:
    """Accept each snapshot that deletes at most ``max_deleted_percent`` of the last accepted snapshot's keys.

    All consecutive snapshots are compared in one pass. Only a snapshot that follows a rejected one needs
    a separate comparison, which reads just that snapshot and its base.
    """
    counts_by_date = _collect_counts_by_date(archive.audit())
    base_date = None
    for prev_date, curr_date in pairwise([None, *archive.dates]):
        if base_date != prev_date:
            counts_by_date |= _collect_counts_by_date(
                archive.only([base_date, curr_date]).audit([curr_date])
            )
        _, inserted, updated, deleted, unchanged = counts_by_date[curr_date]
        is_accepted = 100 * deleted <= max_deleted_percent * (
            deleted + updated + unchanged
        )
        yield SnapshotVerdict(
            curr_date, base_date, inserted, updated, deleted, is_accepted
        )
        if is_accepted:
            base_date = curr_date
        else:
            log.warning(
                "Holding back the snapshot of %s, which lacks %d keys of that of %s",
                curr_date,
                deleted,
                base_date,
            )


def _collect_counts_by_date(audit_df: DataFrame) -> dict[date, Row]:
    return {row[SNAPSHOT_DATE]: row for row in count_changes(audit_df).collect()}
