"""Count-based comparisons that aggregate row fingerprints instead of joining rows.

Duplicates are combined map-side before each shuffle, so neither hot keys nor heavy duplication overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    has_non_null_key,
    pack_struct,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import (
    DIGEST_COLUMN,
    fingerprint,
    unique_fingerprint_or_null,
)
from snapdiff.labels import change_flag
from snapdiff.operators.alignment import align_schemas, conform_to_schema


def key_tally(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either table, including null keys, with the following columns.

    - ``prev_rows``, ``curr_rows``: the row count in each table.
    - ``prev_variants``, ``curr_variants``: the distinct row count in each table.
    - ``equal_pairs``: the number of (previous, current) row pairs that match on the key and are equal.
    - ``sets_differ``, ``bags_differ``: whether the rows differ as sets and as multisets, respectively.
    - ``curr_fingerprint``: the fingerprint of the current rows, if they are all identical.
    """
    prev_side, curr_side = align_schemas(prev, curr, keys)
    combined = prev_side.fingerprinted(F.lit(True).alias("__is_prev")).union(
        curr_side.fingerprinted(F.lit(False))
    )
    variants = combined.groupBy(*quote_names(keys), DIGEST_COLUMN).agg(
        F.count_if("__is_prev").alias("__old"),
        F.count_if(~F.col("__is_prev")).alias("__new"),
    )
    prev_count = F.col("__old")
    curr_count = F.col("__new")
    return variants.groupBy(quote_names(keys)).agg(
        F.sum(prev_count).alias("prev_rows"),
        F.sum(curr_count).alias("curr_rows"),
        F.count_if(prev_count > 0).alias("prev_variants"),
        F.count_if(curr_count > 0).alias("curr_variants"),
        F.sum(
            F.when(has_non_null_key(keys), prev_count * curr_count).otherwise(0)
        ).alias("equal_pairs"),
        F.bool_or(F.least(prev_count, curr_count) == 0).alias("sets_differ"),
        F.bool_or(prev_count != curr_count).alias("bags_differ"),
        unique_fingerprint_or_null(F.when(curr_count > 0, F.col(DIGEST_COLUMN))).alias(
            "curr_fingerprint"
        ),
    )


def key_flags(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a change flag per non-null key in either table, comparing each key's set of distinct rows."""
    flag = change_flag(
        F.col("prev_rows") > 0, F.col("curr_rows") > 0, ~F.col("sets_differ")
    )
    return (
        key_tally(prev, curr, keys)
        .filter(has_non_null_key(keys))
        .select(*quote_names(keys), flag)
    )


def change_counts(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the input row counts and the number of rows an audit would have per change type."""
    prev_rows = F.col("prev_rows")
    curr_rows = F.col("curr_rows")
    equal_pairs = F.col("equal_pairs")
    is_matched = has_non_null_key(keys) & (prev_rows > 0) & (curr_rows > 0)
    counts_per_key = {
        "prev_rows": prev_rows,
        "curr_rows": curr_rows,
        "inserted": F.when(~is_matched, curr_rows),
        "updated": F.when(is_matched, prev_rows * curr_rows - equal_pairs),
        "unchanged": equal_pairs,
        "prev_only": F.when(~is_matched, prev_rows),
    }
    totals = [
        F.coalesce(F.sum(count), F.lit(0)).alias(name)
        for name, count in counts_per_key.items()
    ]
    return key_tally(prev, curr, keys).agg(*totals)


def key_quality(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null and duplicate keys, with the number of ``audit_rows`` each would produce."""
    fanout = F.when(
        has_non_null_key(keys), F.greatest("prev_rows", F.lit(1))
    ).otherwise(1)
    return (
        key_tally(prev, curr, keys)
        .filter((F.greatest("prev_rows", "curr_rows") > 1) | ~has_non_null_key(keys))
        .select(
            *quote_names(keys),
            "prev_rows",
            "curr_rows",
            "prev_variants",
            "curr_variants",
        )
        .withColumn("audit_rows", fanout * F.col("curr_rows"))
    )


def reconcile(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys whose rows differ between two named copies of a table, counting duplicates.

    ``verdict`` is ``only_<name>`` or ``different``, and ``<name>_rows`` is the key's row count in each table.
    """
    first, second = tables
    first_rows = F.col("prev_rows")
    second_rows = F.col("curr_rows")
    verdict = (
        F.when(second_rows == 0, f"only_{first}")
        .when(first_rows == 0, f"only_{second}")
        .otherwise("different")
    )
    mismatches = key_tally(tables[first], tables[second], keys).filter(
        has_non_null_key(keys) & F.col("bags_differ")
    )
    return mismatches.select(
        *quote_names(keys),
        verdict.alias("verdict"),
        first_rows.alias(f"{first}_rows"),
        second_rows.alias(f"{second}_rows"),
    )


def changed_entities(
    tables: Mapping[str, tuple[DataFrame, DataFrame]], keys: Sequence[str]
) -> DataFrame:
    """Return the entities whose set of rows changed in any of several (prev, curr) tables that share their key.

    The result has one boolean column per table, named as in ``tables``.
    """
    changes = [
        key_tally(prev, curr, keys)
        .filter(has_non_null_key(keys) & F.col("sets_differ"))
        .select(*quote_names(keys), F.lit(index).alias("__table"))
        for index, (prev, curr) in enumerate(tables.values())
    ]
    changed_flags = [
        F.bool_or(F.col("__table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return (
        reduce(DataFrame.union, changes).groupBy(quote_names(keys)).agg(*changed_flags)
    )


def row_diff(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Compare tables without a key, returning the distinct rows whose ``prev_count`` and ``curr_count`` differ.

    Rows are grouped by fingerprint, because grouping by the columns themselves would merge 0.0 with -0.0.
    """
    row = pack_struct(curr.columns).alias("row")
    digest = fingerprint(get_typed_columns(curr, curr.columns)).alias("digest")
    prev_tagged = conform_to_schema(prev, curr.schema).select(
        row, digest, F.lit(True).alias("is_prev")
    )
    combined = prev_tagged.union(curr.select(row, digest, F.lit(False))).select(
        "row", "digest.*", "is_prev"
    )
    counts = combined.groupBy("high", "low").agg(
        F.first("row").alias("row"),
        F.count_if("is_prev").alias("prev_count"),
        F.count_if(~F.col("is_prev")).alias("curr_count"),
    )
    return counts.filter("prev_count != curr_count").select(
        "row.*", "prev_count", "curr_count"
    )
