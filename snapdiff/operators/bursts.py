"""Sessionize each key's records into bursts, in which consecutive records are at most a given gap apart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import has_non_null_key, quote_names
from snapdiff.operators.feed import ORDER_COLUMNS
from snapdiff.operators.timeline import preceding_rows_window


def to_single_record_bursts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each distinct record with a non-null key into a single-record burst."""
    keyed_df = records.filter(has_non_null_key(keys)).select(
        *quote_names(keys), *ORDER_COLUMNS, "is_deleted"
    )
    return keyed_df.distinct().selectExpr(
        *quote_names(keys),
        "changed_at AS first_at",
        "changed_at AS last_at",
        "1L AS record_count",
        "record_id AS last_record_id",
        "is_deleted",
    )


def merge_bursts(bursts: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge bursts that overlap or are at most ``gap`` apart.

    Bursts that start in the same time bucket of width ``gap`` always merge. Pre-aggregating them limits
    the window to one row per key and bucket, regardless of how many records a hot key has.
    """
    interval = F.lit(gap)
    time_bucket = F.call_function(
        "div", F.expr("first_at - TIMESTAMP_NTZ '0001-01-01'"), interval
    ).alias("__stretch")
    bucketed_df = bursts.groupBy(*quote_names(keys), time_bucket).agg(
        *_burst_aggregates()
    )
    merge_cutoff = (
        F.max("last_at").over(preceding_rows_window(quote_names(keys), ["__stretch"]))
        + interval
    )
    flagged_df = bucketed_df.withColumn("__starts", F.col("first_at") > merge_cutoff)
    burst_id = F.count_if("__starts").over(
        Window.partitionBy(quote_names(keys)).orderBy("__stretch")
    )
    by_burst = flagged_df.withColumn("__burst", burst_id).groupBy(
        *quote_names(keys), "__burst"
    )
    return by_burst.agg(*_burst_aggregates()).drop("__burst")


def _burst_aggregates() -> list[Column]:
    last_record = F.max(F.struct("last_at", "last_record_id", "is_deleted"))
    return [
        F.min("first_at").alias("first_at"),
        last_record["last_at"].alias("last_at"),
        F.sum("record_count").alias("record_count"),
        last_record["last_record_id"].alias("last_record_id"),
        last_record["is_deleted"].alias("is_deleted"),
    ]
