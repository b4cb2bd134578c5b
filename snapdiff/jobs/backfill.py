"""Backfill the audit for a snapshot archive."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from snapdiff.labels import FLAG
from snapdiff.operators.archive import SNAPSHOT_DATE, Archive
from snapdiff.sources.versioned import VersionedTable


def backfill_audit(
    archive: Archive, output: str, redo: Collection[date] = (), batch_size: int = 24
) -> DataFrame:
    """Write each snapshot's audit, partitioned by date and flag, and return the full table as read from storage.

    A date is written only if it is missing, its predecessor has changed since it was last compared, or it
    is listed in ``redo``. Each batch processes ``batch_size`` dates in one pass and commits them.
    """
    table = VersionedTable(archive.rows.sparkSession, output, [SNAPSHOT_DATE, FLAG])
    predecessors = {
        str(day): str(prev_day) for prev_day, day in pairwise([None, *archive.dates])
    }
    completed = table.notes.get("compared_with", {})
    pending = [
        day
        for day in archive.dates
        if day in redo or completed.get(str(day)) != predecessors[str(day)]
    ]
    for start in range(0, len(pending), batch_size):
        batch_dates = pending[start : start + batch_size]
        completed |= {str(day): predecessors[str(day)] for day in batch_dates}
        table.replace_partitions(
            archive.audit(batch_dates), batch_dates, compared_with=completed
        )
    return table.read() if completed else archive.audit()
