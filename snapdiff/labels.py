"""CDC flags and audit column definitions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values and column names that consumers of audit tables rely on.
INSERT = "I"
UPDATE = "U"
UNCHANGED = "NC"
DELETE = "D"
STALE = "STALE"

FLAG = "cdc_flag"
LOAD_TIME = "load_timestamp"
ROW_HASH = "row_hash"

# Report column name for each flag's row count.
COUNT_NAMES = {
    INSERT: "inserted",
    UPDATE: "updated",
    DELETE: "deleted",
    UNCHANGED: "unchanged",
    STALE: "stale",
}


def change_flag(existed: Column, exists: Column, same: Column) -> Column:
    """Build the ``cdc_flag`` column from three conditions, treating null as false.

    A record absent both before and after, such as a delete for an unknown key, is flagged as unchanged.
    """
    return (
        F.when(existed & exists, F.when(same, UNCHANGED).otherwise(UPDATE))
        .when(exists, INSERT)
        .when(existed, DELETE)
        .otherwise(UNCHANGED)
        .alias(FLAG)
    )


def has_flag(*flags: str) -> Column:
    """Return a condition that is true where ``cdc_flag`` is one of ``flags``."""
    return F.col(FLAG).isin(*flags)


def flag_counts(*flags: str) -> list[Column]:
    """Return aggregate expressions that count the rows with each of ``flags``."""
    return [F.count_if(has_flag(flag)).alias(COUNT_NAMES[flag]) for flag in flags]


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time`` (assumed to be UTC if timezone-naive), or the current UTC time by default."""
    if run_time is None:
        return datetime.now(timezone.utc)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)


def load_time_column(load_time: datetime | None = None) -> Column:
    """Build the ``load_timestamp`` column as a literal, so that every action and retry sees the same value."""
    return F.lit(resolve_run_time(load_time)).alias(LOAD_TIME)
