"""Pair the before and after images of each key, for operators that require one row per key.

Duplicate rows count once. A key is *ambiguous* if it has conflicting rows within one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    TypedColumn,
    column,
    has_non_null_key,
    columns_except,
    pack_struct,
    quote_names,
)
from snapdiff.functions.digest import (
    DIGEST_COLUMN,
    unique_fingerprint_or_null,
    with_fingerprint,
)
from snapdiff.labels import FLAG, change_flag
from snapdiff.operators.alignment import (
    AlignedTable,
    align_schemas,
    coerce_to_common_type,
)
from snapdiff.operators.skew import lookup_join

# Reasons for rejecting a row.
NULL_KEY = "null_key"
AMBIGUOUS_KEY = "ambiguous_key"


def pair_images(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    how: str = "full",
    columns: Sequence[str] | None = None,
    keep_ambiguous: bool = False,
) -> DataFrame:
    """Return each key with its ``before`` and ``after`` structs, ``cdc_flag``, ``prev_rows`` and ``curr_rows``.

    If a key is missing from one side, that side's image and row count are null. Null keys are excluded. Each
    side is shuffled once, after map-side aggregation by key.

    Args:
        how: Join type: ``full`` for all keys, ``left`` for current keys, ``inner`` for shared keys.
        columns: Columns to include in the images. All columns are compared, but only these are shuffled.
        keep_ambiguous: Return keys that are ambiguous in either table with a null flag, instead of dropping them.
    """
    old, new = align_schemas(prev, curr, keys)
    before = _aggregate_per_key(old, columns).toDF(
        *keys, "before", "prev_rows", "__before"
    )
    after = _aggregate_per_key(new, columns).toDF(
        *keys, "after", "curr_rows", "__after"
    )
    pairs = after.join(before, list(keys), how)
    is_ambiguous = F.expr(
        "prev_rows IS NOT NULL AND __before IS NULL OR curr_rows IS NOT NULL AND __after IS NULL"
    )
    flag = change_flag(
        F.isnotnull("prev_rows"), F.isnotnull("curr_rows"), F.expr("__before = __after")
    )
    if keep_ambiguous:
        flag = F.when(~is_ambiguous, flag).alias(FLAG)
    else:
        pairs = pairs.filter(~is_ambiguous)
    return pairs.select(
        *quote_names(keys), "before", "after", flag, "prev_rows", "curr_rows"
    )


def paired_values(pairs: DataFrame) -> dict[str, tuple[TypedColumn, TypedColumn]]:
    """Map each field of the ``after`` image to its old and new values, coerced to a common type."""
    before = pairs.schema["before"].dataType
    after = pairs.schema["after"].dataType
    if not after.names:
        raise ValueError("the tables have only key columns, so no value can change")
    return {
        name: coerce_to_common_type(
            TypedColumn(column("before", name), before[name].dataType),
            TypedColumn(column("after", name), after[name].dataType),
        )
        for name in after.names
    }


def unambiguous_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping null and ambiguous keys."""
    deduplicated = _aggregate_per_key(align_schemas(df, df, keys)[0]).filter(
        F.isnotnull(DIGEST_COLUMN)
    )
    return deduplicated.select(*quote_names(keys), "__image.*")


def ambiguous_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that have conflicting rows. Only keys and fingerprints are shuffled."""
    hashed = with_fingerprint(
        df.filter(has_non_null_key(keys)), columns_except(df, keys)
    )
    key_digests = hashed.groupBy(quote_names(keys)).agg(
        unique_fingerprint_or_null(F.col(DIGEST_COLUMN)).alias(DIGEST_COLUMN)
    )
    return key_digests.filter(F.isnull(DIGEST_COLUMN)).drop(DIGEST_COLUMN)


def ambiguous_in_either(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys that are ambiguous in at least one of the two tables."""
    return ambiguous_keys(prev, keys).union(ambiguous_keys(curr, keys)).distinct()


def rejected_rows(
    df: DataFrame, keys: Sequence[str], ambiguous_keys_df: DataFrame
) -> DataFrame:
    """Return rows whose key is null or in ``ambiguous_keys_df`` (which must be distinct), with a ``reason``."""
    flagged = lookup_join(
        df, ambiguous_keys_df.withColumn("__reason", F.lit(AMBIGUOUS_KEY)), keys
    )
    reason = F.when(has_non_null_key(keys), F.col("__reason")).otherwise(NULL_KEY)
    return flagged.filter(reason.isNotNull()).select(
        *quote_names(df.columns), reason.alias("reason")
    )


def require_clear_keys(keys: Sequence[str], **tables: DataFrame) -> None:
    """Raise ``ValueError`` if a key is null or ambiguous in any of the named tables."""
    for table_name, df in tables.items():
        if not df.filter(~has_non_null_key(keys)).isEmpty():
            raise ValueError(f"{table_name} has rows with a null key")
        example = ambiguous_keys(df, keys).first()
        if example:
            raise ValueError(
                f"{table_name} has ambiguous keys, whose rows differ, such as {example.asDict()}"
            )


def _aggregate_per_key(
    side: AlignedTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate each non-null key to an arbitrary row, a row count, and a fingerprint (null if its rows conflict)."""
    keys = list(side.keys)
    image = pack_struct(columns_except(side.rows, keys) if columns is None else columns)
    hashed = side.fingerprinted(image.alias("__image")).filter(has_non_null_key(keys))
    return hashed.groupBy(quote_names(keys)).agg(
        F.first("__image").alias("__image"),
        F.count("*"),
        unique_fingerprint_or_null(F.col(DIGEST_COLUMN)).alias(DIGEST_COLUMN),
    )
