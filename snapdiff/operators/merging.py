"""Idempotent operations that apply changes to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    columns_except,
    pack_struct,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import fingerprint
from snapdiff.labels import DELETE, FLAG, INSERT, UPDATE, has_flag
from snapdiff.operators.skew import balanced_join, find_hot_keys, lookup_join


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a CDC change set: replace all rows of each key it contains, and remove keys flagged as deleted."""
    unaffected_rows = lookup_join(
        target, changes.select(quote_names(keys)).distinct(), keys, "left_anti"
    )
    return (
        changes.filter(~has_flag(DELETE))
        .select(quote_names(target.columns))
        .unionByName(unaffected_rows)
    )


def upsert(target: DataFrame, increment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the increment's new keys into the target and update each target row that differs. Nothing is deleted.

    The increment must have one row per key. The target must have the same columns, plus a ``cdc_flag`` that
    records each row's last change type.
    """
    value_cols = columns_except(increment, keys)
    row_struct = pack_struct(value_cols)
    digest = fingerprint(get_typed_columns(increment, value_cols))
    existing = target.select(
        *quote_names(keys),
        row_struct.alias("__old"),
        digest.alias("__old_digest"),
        FLAG,
    )
    incoming = increment.select(
        *quote_names(keys), row_struct.alias("__new"), digest.alias("__new_digest")
    )
    hot_keys = {
        key: (row_count, 1) for key, row_count in find_hot_keys(target, keys).items()
    }
    flag = (
        F.when(F.isnull("__old"), INSERT)
        .when(F.expr("__old_digest != __new_digest"), UPDATE)
        .otherwise(F.col(FLAG))
    )
    return (
        balanced_join(existing, incoming, keys, "full", hot_keys)
        .select(
            *quote_names(keys),
            F.coalesce("__new", "__old").alias("__row"),
            flag.alias(FLAG),
        )
        .select("*", "__row.*")
        .select(quote_names(target.columns))
    )
