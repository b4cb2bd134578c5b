"""Replaying a feed of increments onto a snapshot.

A feed holds *records*: whole rows as they were saved, or deletions, in an envelope of four columns.

- ``record_id`` identifies the record; rows with the same id are redeliveries and count once.
- ``batch_date`` is the increment that delivered it.
- ``changed_at`` is when it was saved. A key's records are ordered by it, then by ``record_id``.
- ``is_deleted`` marks a deletion, whose values mean nothing.

Records with a null key are ignored. A *base* is the snapshot that the feed starts from.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    column,
    date_literal,
    has_non_null_key,
    is_true,
    columns_except,
    pack_struct,
    quote_names,
)
from snapdiff.functions.digest import (
    DIGEST_COLUMN,
    unique_fingerprint_or_null,
    with_fingerprint,
)
from snapdiff.labels import DELETE, INSERT, UNCHANGED, change_flag, has_flag
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.copies import deduplicate
from snapdiff.operators.skew import lookup_join
from snapdiff.operators.tally import key_tally

ENVELOPE_COLUMNS = ["record_id", "batch_date", "changed_at", "is_deleted"]
ORDER_COLUMNS = ["changed_at", "record_id"]

# The columns of base_states().
BASE_ROWS = "__base_rows"
BASE_DIGEST = "__base_digest"


def payload(feed: DataFrame) -> DataFrame:
    """The rows of a feed without their envelope."""
    return feed.drop(*ENVELOPE_COLUMNS, DIGEST_COLUMN)


def is_upsert() -> Column:
    """True for a record that is no deletion."""
    return ~F.col("is_deleted")


def days_late() -> Column:
    """The number of days from a record's save to its delivery."""
    return F.datediff("batch_date", F.to_date("changed_at"))


def in_batches(days: Iterable[date | None]) -> Column:
    """True for the records that the increments of those days delivered."""
    return F.col("batch_date").isin([date_literal(day) for day in days])


def batch_dates(feed: DataFrame) -> list[date]:
    """The dates of the increments, in order."""
    return sorted(day for (day,) in feed.select("batch_date").distinct().collect())


def latest_batch_date(feed: DataFrame) -> date | None:
    """The date of the newest increment, if there is one."""
    return feed.agg(F.max("batch_date")).first()[0]


def fingerprinted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records or base rows with the fingerprint of their values: the columns that are neither key nor envelope."""
    return with_fingerprint(rows, columns_except(rows, [*keys, *ENVELOPE_COLUMNS]))


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """The records without their redeliveries."""
    return deduplicate(feed, ["record_id"])


def latest_records(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last record of each key. Each task forwards one candidate per key, however hot the key is."""
    last = F.max_by(
        pack_struct(columns_except(feed, keys)), pack_struct(ORDER_COLUMNS)
    ).alias("__last")
    return (
        feed.filter(has_non_null_key(keys))
        .groupBy(quote_names(keys))
        .agg(last)
        .select(*quote_names(keys), "__last.*")
    )


def base_states(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per non-null key of a fingerprinted base: its number of rows, and their fingerprint if all are alike."""
    figures = F.count("*").alias(BASE_ROWS), unique_fingerprint_or_null(
        F.col(DIGEST_COLUMN)
    ).alias(BASE_DIGEST)
    return base.filter(has_non_null_key(keys)).groupBy(quote_names(keys)).agg(*figures)


def replay(base: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The base after the feed: a key's last record replaces all its rows, or removes them.

    The envelope columns tell which record a row comes from, and are null for untouched rows.
    """
    layout = quote_names([*base.columns, *ENVELOPE_COLUMNS])
    untouched = lookup_join(
        base, feed.select(quote_names(keys)).distinct(), keys, "left_anti"
    )
    saved = latest_records(feed.select(layout), keys).filter(is_upsert())
    return saved.unionByName(untouched, allowMissingColumns=True).select(layout)


def state_as_of(
    base: DataFrame, feed: DataFrame, keys: Sequence[str], moment: datetime
) -> DataFrame:
    """The table just before ``moment``. ``known_later`` marks rows delivered on that day or after it."""
    # As text, the moment is read in the type of changed_at instead of being shifted to this machine's zone.
    earlier = feed.filter(F.col("changed_at") < moment.isoformat())
    known_later = is_true(F.col("batch_date") >= date_literal(moment.date())).alias(
        "known_later"
    )
    return replay(base, earlier, keys).select(
        *quote_names(base.columns), "record_id", known_later
    )


def net_changes(base: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The smallest change set with the feed's effect on the base: at most one row per key."""
    states = base_states(
        fingerprinted(conform_to_schema(base, payload(feed).schema), keys), keys
    )
    counts = feed.groupBy(quote_names(keys)).agg(
        F.count_distinct("record_id").alias("record_count")
    )
    saved = is_upsert()
    values = [
        F.when(saved, column(name)).alias(name)
        for name in columns_except(feed, [*keys, *ENVELOPE_COLUMNS])
    ]
    flag = change_flag(
        F.isnotnull(BASE_ROWS), saved, F.col(BASE_DIGEST) == F.col(DIGEST_COLUMN)
    )
    return (
        fingerprinted(latest_records(feed, keys), keys)
        .join(counts, list(keys))
        .join(states, list(keys), "left")
        .select(*quote_names(keys), *values, flag, "record_id", "record_count")
        .filter(~has_flag(UNCHANGED))
    )


def replay_drift(
    base: DataFrame, feed: DataFrame, extract: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The keys for which replaying the feed onto the base does not give the rows of a full extract.

    ``verdict`` is ``only_replayed``, ``only_extracted`` or ``different``. Only fingerprints are shuffled.
    """
    layout = payload(feed).schema
    last = latest_records(
        fingerprinted(feed, keys).select(
            *quote_names(keys), *ORDER_COLUMNS, "is_deleted", DIGEST_COLUMN
        ),
        keys,
    )
    tally = key_tally(
        conform_to_schema(base, layout), conform_to_schema(extract, layout), keys
    ).filter(has_non_null_key(keys))
    replayed = F.coalesce(is_upsert(), F.col("prev_rows") > 0)
    same = F.when(F.isnull("record_id"), ~F.col("sets_differ")).otherwise(
        F.col("curr_fingerprint") == F.col(DIGEST_COLUMN)
    )
    verdict = (
        F.when(has_flag(DELETE), "only_replayed")
        .when(has_flag(INSERT), "only_extracted")
        .otherwise("different")
    )
    return (
        tally.join(last, list(keys), "full")
        .select("*", change_flag(replayed, F.col("curr_rows") > 0, same))
        .filter(~has_flag(UNCHANGED))
        .select(*quote_names(keys), verdict.alias("verdict"), "record_id")
    )
