"""Build and maintain slowly changing dimension (SCD) Type 2 history.

A version holds a key's values from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). ``valid_to``
is null while the version is open.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    column,
    date_literal,
    is_true,
    columns_except,
    quote_names,
)
from snapdiff.functions.digest import DIGEST_COLUMN, with_fingerprint
from snapdiff.labels import DELETE, INSERT, UNCHANGED, UPDATE, change_flag, has_flag
from snapdiff.operators.archive import PLACE, SNAPSHOT_DATE, Archive
from snapdiff.operators.copies import deduplicate
from snapdiff.operators.feed import ENVELOPE_COLUMNS, ORDER_COLUMNS, is_upsert
from snapdiff.operators.pairing import pair_images
from snapdiff.operators.timeline import (
    NextValue,
    LastNonNullBefore,
    SumBefore,
    Timeline,
)


def history_from_archive(archive: Archive) -> DataFrame:
    """Build one version per run of consecutive snapshots in which a key is present with the same values."""
    periods = archive.distinct_rows().withColumn(
        "valid_to", archive.date_at(F.col(PLACE) + 1)
    )
    return _merge_adjacent(
        periods.withColumnRenamed(SNAPSHOT_DATE, "valid_from"),
        archive.keys,
        archive.values,
    )


def history_from_feed(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one version per upsert that changes its key's state, regardless of late or duplicate delivery."""
    value_columns = columns_except(feed, [*keys, *ENVELOPE_COLUMNS])
    state = F.struct("is_deleted", DIGEST_COLUMN)
    state_changes = (
        Timeline(feed, keys, ORDER_COLUMNS)
        .transform(lambda records: with_fingerprint(records, value_columns))
        .with_columns(__prior=LastNonNullBefore(state))
        .transform(
            lambda records: records.filter(
                F.col("is_deleted") | ~state.eqNullSafe(F.col("__prior"))
            )
        )
        .with_columns(
            valid_to=NextValue(F.col("changed_at")),
            __earlier=SumBefore(is_upsert().cast("int")),
        )
    )
    return state_changes.rows.filter(is_upsert()).select(
        *quote_names(keys),
        F.expr("int(coalesce(__earlier, 0) + 1) AS version_no"),
        *quote_names(value_columns),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def merge_snapshot(
    open_versions: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Merge a full snapshot into the open versions, returning both open and newly closed versions.

    Keys that are null or ambiguous in the snapshot leave the history unchanged.
    """
    value_columns = columns_except(snapshot, keys)
    effective_date = date_literal(snapshot_date)

    def build_version(image: str, valid_from: Column, valid_to: Column) -> Column:
        fields = [column(image, name) for name in value_columns]
        return F.struct(
            *fields,
            valid_from.alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
        )

    old_version = build_version(
        "before",
        column("before", "valid_from"),
        F.when(has_flag(UPDATE, DELETE), effective_date),
    )
    new_version = build_version("after", effective_date, F.lit(None))
    versions = F.array(
        F.when(F.isnotnull("before"), old_version),
        F.when(has_flag(INSERT, UPDATE), new_version),
    )
    return (
        pair_images(open_versions, snapshot, keys, keep_ambiguous=True)
        .select(*quote_names(keys), F.explode(versions).alias("__version"))
        .filter(F.isnotnull("__version"))
        .select(*quote_names(keys), "__version.*")
        .withColumn("is_current", F.isnull("valid_to"))
    )


def backfill_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_date: date,
    next_snapshot_date: date | None,
) -> DataFrame:
    """Backfill a late-arriving snapshot, giving the same history as a full rebuild without reading other snapshots.

    ``next_snapshot_date`` is the date of the next snapshot already in the history. The period between the
    two dates is removed from every version and filled from the snapshot, then adjacent periods with equal
    values are merged.
    """
    value_columns = columns_except(snapshot, keys)
    start = date_literal(snapshot_date)
    end = date_literal(next_snapshot_date)
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")

    def build_period(period_start: Column, period_end: Column) -> Column:
        return F.struct(period_start.alias("valid_from"), period_end.alias("valid_to"))

    period_before = F.when(
        valid_from < start, build_period(valid_from, F.least(valid_to, start))
    )
    period_after = F.when(
        F.coalesce(valid_to > end, end.isNotNull()),
        build_period(F.greatest(valid_from, end), valid_to),
    )
    trimmed_periods = history.select(
        *quote_names([*keys, *value_columns]),
        F.inline(F.array(period_before, period_after)),
    )
    backfill_periods = deduplicate(snapshot, keys).withColumns(
        {"valid_from": start, "valid_to": end}
    )
    periods = trimmed_periods.filter(valid_from.isNotNull()).unionByName(
        backfill_periods
    )
    return _merge_adjacent(
        with_fingerprint(periods, value_columns), keys, value_columns
    )


def period_changes(
    old_history: DataFrame, new_history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the versions that exist in only one of two histories, or whose ``valid_to`` differs between them."""
    version_keys = [*keys, "valid_from"]
    before = old_history.selectExpr(
        *quote_names(version_keys), "valid_to AS old_valid_to", "true AS __old"
    )
    after = new_history.selectExpr(
        *quote_names(version_keys), "valid_to AS new_valid_to", "true AS __new"
    )
    flag = change_flag(
        F.col("__old"), F.col("__new"), F.expr("old_valid_to <=> new_valid_to")
    )
    return (
        before.join(after, version_keys, "full")
        .select(*quote_names(version_keys), flag, "old_valid_to", "new_valid_to")
        .filter(~has_flag(UNCHANGED))
    )


def valid_on(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions that are valid on ``as_of_date``."""
    as_of = date_literal(as_of_date)
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def _merge_adjacent(
    periods: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's contiguous periods with equal fingerprints into numbered versions (gaps and islands)."""
    window = Window.partitionBy(quote_names(keys)).orderBy("valid_from")
    start = F.struct("valid_from", DIGEST_COLUMN)
    end = F.struct("valid_to", DIGEST_COLUMN)
    boundaries = periods.withColumns(
        {
            "__opens": ~is_true(F.lag(end).over(window) == start),
            "__closes": ~is_true(F.lead(start).over(window) == end),
        }
    ).filter("__opens OR __closes")
    version_end = F.when(F.col("__closes"), F.col("valid_to")).otherwise(
        F.lead("valid_to").over(window)
    )
    version_no = F.row_number().over(window).alias("version_no")
    return (
        boundaries.withColumn("valid_to", version_end)
        .filter("__opens")
        .select(
            *quote_names(keys),
            version_no,
            *quote_names(value_columns),
            "valid_from",
            "valid_to",
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
