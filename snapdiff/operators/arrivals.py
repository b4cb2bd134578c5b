"""Classify feed records in arrival order, which can differ from event-time order.

A record is *superseded*, and flagged ``STALE``, if an earlier batch contains a newer record for the same key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    date_literal,
    has_non_null_key,
    is_true,
    columns_except,
    pack_struct,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import DIGEST_COLUMN, fingerprint
from snapdiff.labels import FLAG, STALE, change_flag
from snapdiff.operators.feed import (
    BASE_DIGEST,
    BASE_ROWS,
    ORDER_COLUMNS,
    base_states,
    days_late,
    is_upsert,
    latest_records,
    payload,
)
from snapdiff.operators.timeline import (
    MinAfter,
    LastNonNullBefore,
    Timeline,
    preceding_rows_window,
)


def arrival_report(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return per-batch counts of ``delivered`` rows and of distinct, null-key, late and superseded records."""
    keyed_df = _with_superseded_flag(
        Timeline(feed, keys, ORDER_COLUMNS, carry=["batch_date"])
    ).rows.drop(*keys)
    null_key_df = (
        feed.filter(~has_non_null_key(keys))
        .select("batch_date", *ORDER_COLUMNS)
        .distinct()
        .withColumn("keyless", F.lit(True))
    )
    by_batch = keyed_df.unionByName(null_key_df, allowMissingColumns=True).groupBy(
        "batch_date"
    )
    metrics = by_batch.agg(
        F.count("*").alias("record_count"),
        F.count_if("keyless").alias("null_ids"),
        F.count_if(days_late() > 0).alias("late"),
        F.count_if("overtaken").alias("overtaken"),
        F.greatest(F.max(days_late()), F.lit(0)).alias("max_days_late"),
    )
    return (
        feed.groupBy("batch_date")
        .agg(F.count("*").alias("delivered"))
        .join(metrics, "batch_date")
    )


def label_daily_changes(
    records: DataFrame, applied_records: DataFrame, base: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label the latest record per key and day by comparing it with the state before that day.

    ``applied_records`` holds previously applied records, and all three inputs must be fingerprinted. The state
    before a day is the latest record from earlier days, so a single window with one row per key and day labels any
    number of days at once. ``row_change`` is the record's net effect on the state's row count.
    """
    version = pack_struct([*ORDER_COLUMNS, "is_deleted", DIGEST_COLUMN])
    prior = F.col("__prior")
    latest_applied = applied_records.groupBy(quote_names(keys)).agg(
        F.max(version).alias("__known")
    )
    latest_preceding = F.max(version).over(
        preceding_rows_window(quote_names(keys), ["batch_date"])
    )
    df = (
        latest_records(records, [*keys, "batch_date"])
        .join(latest_applied, list(keys), "left")
        .join(base_states(base, keys), list(keys), "left")
        .withColumn("__prior", F.greatest("__known", latest_preceding))
    )
    is_stale = prior > version
    prior_row_count = F.coalesce(
        (~prior["is_deleted"]).cast("int"), BASE_ROWS, F.lit(0)
    )
    flag = change_flag(
        prior_row_count > 0,
        is_upsert(),
        F.coalesce(prior[DIGEST_COLUMN], BASE_DIGEST) == F.col(DIGEST_COLUMN),
    )
    return df.select(
        *quote_names(records.columns),
        F.when(is_stale, STALE).otherwise(flag).alias(FLAG),
        F.when(is_stale, 0)
        .otherwise(is_upsert().cast("int") - prior_row_count)
        .alias("row_change"),
    )


def label_records(
    records: DataFrame, applied_records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each record by comparing it with the previous record for its key, identified by ``prior_record_id``.

    Stale records are never used as the baseline. ``records`` must contain complete batches, and ``applied_records``
    the latest fingerprinted record per key from all earlier batches. The records' values are shuffled anyway, so
    their fingerprints are computed after the shuffle, just before the comparison.
    """
    min_batch_date = date_literal(date.min)
    history = applied_records.withColumns(
        {"batch_date": min_batch_date, "__is_known": F.lit(True)}
    )
    timeline = Timeline(
        records.unionByName(history, allowMissingColumns=True), keys, ORDER_COLUMNS
    )
    is_stale = F.col("overtaken")
    prior = F.col("__prior")
    version = F.when(~is_stale, pack_struct(["record_id", "is_deleted", DIGEST_COLUMN]))
    digest = F.coalesce(
        DIGEST_COLUMN,
        fingerprint(get_typed_columns(records, columns_except(payload(records), keys))),
    )
    fingerprinted = _with_superseded_flag(timeline).transform(
        lambda df: df.withColumn(DIGEST_COLUMN, digest)
    )
    df = fingerprinted.with_columns(__prior=LastNonNullBefore(version)).rows
    flag = change_flag(
        ~prior["is_deleted"], is_upsert(), prior[DIGEST_COLUMN] == F.col(DIGEST_COLUMN)
    )
    return df.filter(F.isnull("__is_known")).select(
        *quote_names(records.columns),
        F.when(is_stale, STALE).otherwise(flag).alias(FLAG),
        F.when(~is_stale, prior["record_id"]).alias("prior_record_id"),
    )


def _with_superseded_flag(timeline: Timeline) -> Timeline:
    is_superseded = is_true(F.col("__soonest") < F.col("batch_date"))
    with_earliest_batch = timeline.with_columns(__soonest=MinAfter(F.col("batch_date")))
    return with_earliest_batch.transform(
        lambda df: df.withColumn("overtaken", is_superseded)
    )
