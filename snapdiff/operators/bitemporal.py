"""Bitemporal history: valid time (when a row version applied) and transaction time (when that was known).

The history as of a day depends on each record's neighbours among the records delivered by then. Sorting the feed
for each day would take one pass per day. Instead, the batch dates are split into the *spans* of a binary indexed
tree (Fenwick, 1994): any prefix of days consists of a few spans, and each day belongs to a few. Each record
therefore appears in about log2(days) window partitions, without its payload columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    date_literal,
    has_non_null_key,
    columns_except,
    quote_names,
)
from snapdiff.operators.feed import (
    ENVELOPE_COLUMNS,
    ORDER_COLUMNS,
    batch_dates,
    deduplicate_records,
    is_upsert,
)
from snapdiff.operators.sizing import sized_repartition
from snapdiff.operators.skew import find_hot_keys, with_hot_key_metric
from snapdiff.operators.timeline import MinAfter, LastNonNullBefore, Timeline
from snapdiff.operators.validation import check_reserved_columns, check_keys
from snapdiff.sources.inline import inline_table

PERIOD_COLUMNS = ["valid_from", "valid_to", "known_from", "known_to"]


def bitemporal_history(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per upsert and range of days over which its ``valid_to`` was unchanged.

    An upsert is valid from its event time (``valid_from``) until that of the next known record for its key,
    including deletes (``valid_to``). Each row was current from ``known_from`` until ``known_to``, exclusive.
    Open-ended bounds are null. No-op and zero-duration upserts are kept. Later batches only add rows and set
    ``known_to``, so results as of an earlier day never change.
    """
    check_keys(keys, feed=feed)
    check_reserved_columns(feed, *PERIOD_COLUMNS)
    row_count = feed.count()
    record_window = Window.partitionBy("record_id").orderBy("known_from")
    revision = F.struct("valid_to")
    periods = (
        sized_repartition(
            _valid_to_revisions(feed, keys, row_count), ["record_id"], row_count
        )
        .withColumn(
            "__as_before", F.lag(revision).over(record_window).eqNullSafe(revision)
        )
        .filter("NOT __as_before")
        .withColumn("known_to", F.lead("known_from").over(record_window))
    )
    upserts = _deduplicate_upserts(feed, keys, row_count).withColumnRenamed(
        "changed_at", "valid_from"
    )
    return upserts.join(periods, "record_id").select(
        "record_id",
        *quote_names(columns_except(feed, ENVELOPE_COLUMNS)),
        *PERIOD_COLUMNS,
    )


def bitemporal_as_of(
    history: DataFrame, valid_at: datetime, known_on: date
) -> DataFrame:
    """Return the history rows that were valid at ``valid_at``, as known on the date ``known_on``."""

    def in_period(start: str, end: str, point: Column | str) -> Column:
        return (F.col(start) <= point) & (F.isnull(end) | (F.col(end) > point))

    # Pass the timestamp as a string so it is cast to the column type without a local time zone conversion.
    is_valid = in_period("valid_from", "valid_to", valid_at.isoformat())
    return history.filter(
        is_valid & in_period("known_from", "known_to", date_literal(known_on))
    )


def _deduplicate_upserts(
    feed: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return the deduplicated upserts from a feed of ``row_count`` rows, partitioned by ``record_id``.

    Deduplicating before the shuffle sorts all the values that a task reads, so it is done only for records
    with too many duplicates for a single task.
    """
    upserts = feed.filter(has_non_null_key(keys) & is_upsert())
    if hot_keys := find_hot_keys(upserts, ["record_id"]):
        flagged_df = with_hot_key_metric(upserts, ["record_id"], hot_keys, "__copies")
        is_hot = F.isnotnull("__copies")
        upserts = (
            flagged_df.filter(~is_hot)
            .unionByName(deduplicate_records(flagged_df.filter(is_hot)))
            .drop("__copies")
        )
    return deduplicate_records(sized_repartition(upserts, ["record_id"], row_count))


def _valid_to_revisions(
    feed: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return each record's ``valid_to`` as of its own batch and each later batch that gives it a new successor.

    A record has at most one revision per day, so the number of days bounds the size of its window partition.
    """
    initial_revision = F.struct(
        "record_id",
        F.col("batch_date").alias("known_from"),
        F.col("__after").alias("valid_to"),
    )
    predecessor_revision = F.struct(
        "__before.record_id",
        F.col("batch_date").alias("known_from"),
        F.col("changed_at").alias("valid_to"),
    )
    revisions = F.when(
        F.expr("__before.batch_date < batch_date"),
        F.array(initial_revision, predecessor_revision),
    ).otherwise(F.array(initial_revision))
    return _neighbours_on_delivery(feed, keys, row_count).select(F.inline(revisions))


def _neighbours_on_delivery(
    feed: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Find each record's same-key predecessor (``__before``) and next event time (``__after``) as of its batch date."""
    days = batch_dates(feed)
    calendar_rows = [
        (day, day_index, _fenwick_spans(day_index, len(days)))
        for day_index, day in enumerate(days, start=1)
    ]
    calendar = inline_table(
        feed.sparkSession,
        calendar_rows,
        "batch_date date, __place int, __spans array<int>",
    )
    exploded_df = feed.join(F.broadcast(calendar), "batch_date").withColumn(
        "__span", F.explode("__spans")
    )
    is_containing_span = F.expr("__span >= __place")
    is_prefix_span = F.expr("__span <= __place")
    timeline = Timeline(
        exploded_df, [*keys, "__span"], ORDER_COLUMNS, carry=["batch_date", "__place"]
    ).with_columns(
        __before=LastNonNullBefore(
            F.when(is_containing_span, F.struct(*ORDER_COLUMNS, "batch_date"))
        ),
        __after=MinAfter(F.when(is_containing_span, F.col("changed_at"))),
    )
    # Each record has only a few rows, spread across tasks, so partial aggregation before the shuffle would not help.
    candidates = sized_repartition(
        timeline.rows.filter(is_prefix_span),
        ["record_id"],
        row_count * len(days).bit_length(),
    )
    by_record = candidates.groupBy(*ORDER_COLUMNS, "batch_date")
    return by_record.agg(
        F.max("__before").alias("__before"), F.min("__after").alias("__after")
    )


def _fenwick_spans(day_index: int, num_days: int) -> list[int]:
    """Return the spans that form the prefix ending at ``day_index``, plus the spans that contain it.

    Span s ends on day s, and its length is the value of the lowest set bit of s.
    """
    spans = set()
    query_index = day_index
    update_index = day_index
    while query_index:
        spans.add(query_index)
        query_index -= query_index & -query_index
    while update_index <= num_days:
        spans.add(update_index)
        update_index += update_index & -update_index
    return sorted(spans)
