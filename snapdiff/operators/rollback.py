"""Compute the corrections needed to roll back one batch of a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    column,
    date_literal,
    columns_except,
    pack_struct,
    quote_names,
)
from snapdiff.functions.digest import DIGEST_COLUMN
from snapdiff.labels import DELETE, FLAG, UNCHANGED, change_flag, has_flag
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.feed import (
    BASE_DIGEST,
    BASE_ROWS,
    ORDER_COLUMNS,
    base_states,
    fingerprinted,
    latest_records,
    payload,
)
from snapdiff.operators.sizing import prefilter_by_keys
from snapdiff.operators.skew import lookup_join
from snapdiff.sources.scratch import materialize


def rollback_corrections(
    base: DataFrame, feed: DataFrame, keys: Sequence[str], bad_batch_date: date | None
) -> DataFrame:
    """Return the rows that restore each key changed by a batch to the state it would have without that batch.

    ``cdc_flag`` is the correction to apply; ``undone_record_id`` and ``restored_record_id`` identify the key's
    latest records with and without the batch. A key that reverts to the base yields one row per base row,
    and a key to delete yields one row with null values.
    """
    base = conform_to_schema(base, payload(feed).schema)
    in_bad_batch = F.col("batch_date").eqNullSafe(date_literal(bad_batch_date))
    bad_batch = feed.filter(in_bad_batch)
    base, other_batches = prefilter_by_keys(base, bad_batch, keys), prefilter_by_keys(
        feed.filter(~in_bad_batch), bad_batch, keys
    )

    undone = F.col("__undone")
    restored = F.col("__restored")
    flag = change_flag(
        existed=~undone["is_deleted"],
        exists=F.coalesce(~restored["is_deleted"], F.isnotnull(BASE_ROWS)),
        same=undone[DIGEST_COLUMN] == F.coalesce(restored[DIGEST_COLUMN], BASE_DIGEST),
    )
    restores_from_feed = ~restored["is_deleted"]
    corrections = materialize(
        _latest_record_struct("__undone", bad_batch, keys)
        .join(
            _latest_record_struct("__restored", other_batches, keys), list(keys), "left"
        )
        .filter(restored.isNull() | (undone["__position"] > restored["__position"]))
        .join(base_states(fingerprinted(base, keys), keys), list(keys), "left")
        .select(
            *quote_names(keys),
            *(
                F.when(restores_from_feed, column("__restored", name)).alias(name)
                for name in columns_except(base, keys)
            ),
            flag,
            undone["record_id"].alias("undone_record_id"),
            restored["record_id"].alias("restored_record_id"),
        )
        .filter(~has_flag(UNCHANGED))
    )
    restores_from_base = F.isnull("restored_record_id") & ~has_flag(DELETE)
    keys_to_restore = corrections.filter(restores_from_base).select(
        *quote_names(keys), FLAG, "undone_record_id", "restored_record_id"
    )
    return corrections.filter(~restores_from_base).unionByName(
        lookup_join(base, keys_to_restore, keys, "inner")
    )


def _latest_record_struct(
    name: str, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest = fingerprinted(latest_records(records, keys), keys).withColumn(
        "__position", pack_struct(ORDER_COLUMNS)
    )
    return latest.select(
        *quote_names(keys), pack_struct(columns_except(latest, keys)).alias(name)
    )
