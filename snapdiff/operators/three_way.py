"""Column-level three-way merge of two independently modified copies of a table against their common base."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from snapdiff.functions.columns import (
    TypedColumn,
    all_of,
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
from snapdiff.functions.equality import null_safe_equals
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.validation import (
    check_reserved_columns,
    check_keys,
    require_columns,
)

CONFLICT = "conflict"
# Columns that hold a conflicting key's values in the base and in each copy.
STATE_COLUMNS = ["base_state", "a_state", "b_state"]


def merge_three_way(
    base: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``a`` and ``b`` against ``base``, returning one row per key in any of the tables.

    The result has the merged columns of ``base``, plus ``outcome``, ``present`` and ``STATE_COLUMNS``.
    A missing row is merged like any other state; if it is the result, ``present`` is false and the values are null.
    The outcome is the first of the following that applies.

    - ``unchanged``: all three tables agree.
    - ``same``: both copies made the same change.
    - ``only_a``, ``only_b``: only that copy changed, so its state is used.
    - ``merged``: all tables have the key and no column has three distinct values, so both copies' changes apply.
    - ``conflict``: the base state is kept. ``STATE_COLUMNS`` are populated only here, with null for a missing row.

    Duplicate rows count once. Null keys, and keys with differing rows within any table, are excluded; use
    :func:`snapdiff.operators.tally.key_quality` to list them. The three tables share one shuffle.
    """
    check_keys(keys, base=base, a=a, b=b)
    check_reserved_columns(base, "outcome", "present", *STATE_COLUMNS)
    for role, df in {"a": a, "b": b}.items():
        require_columns(
            df.columns,
            base.columns,
            f"column_not_in_{role}",
            f"{role} lacks columns that base has",
        )
    value_fields = [base.schema[name] for name in columns_except(base, keys)]
    if not value_fields:
        raise ValueError(
            "the tables have only key columns, so there are no values to merge"
        )

    base_state, a_state, b_state = map(F.col, STATE_COLUMNS)
    base_digest, a_digest, b_digest = (F.col(f"__{state}") for state in STATE_COLUMNS)
    merged_values, mergeable = zip(*map(_merged_column, value_fields))
    outcome = (
        F.when(
            a_digest.eqNullSafe(b_digest),
            F.when(a_digest.eqNullSafe(base_digest), "unchanged").otherwise("same"),
        )
        .when(b_digest.eqNullSafe(base_digest), "only_a")
        .when(a_digest.eqNullSafe(base_digest), "only_b")
        .when(has_non_null_key(STATE_COLUMNS) & all_of(mergeable), "merged")
        .otherwise(CONFLICT)
    )
    is_conflict = F.col("outcome") == CONFLICT
    result = (
        F.when(is_conflict, base_state)
        .when(F.col("outcome") == "merged", F.struct(*merged_values))
        .when(F.col("outcome") == "only_b", b_state)
        .otherwise(a_state)
    )
    states = _collect_key_states(
        [base, conform_to_schema(a, base.schema), conform_to_schema(b, base.schema)],
        keys,
    )
    resolved = states.withColumn("outcome", outcome).withColumn("__result", result)
    conflict_states = [
        F.when(is_conflict, F.col(state)).alias(state) for state in STATE_COLUMNS
    ]
    return resolved.select(
        *quote_names(keys),
        "__result.*",
        "outcome",
        F.isnotnull("__result").alias("present"),
        *conflict_states,
    )


def _collect_key_states(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's values and fingerprint per table, excluding keys with differing rows within any table."""
    value_cols = columns_except(tables[0], keys)
    tagged = (df.withColumn("__from", F.lit(index)) for index, df in enumerate(tables))
    combined = with_fingerprint(
        reduce(DataFrame.unionByName, tagged).filter(has_non_null_key(keys)), value_cols
    )
    aggregates = []
    for index, state in enumerate(STATE_COLUMNS):
        is_from_table = F.col("__from") == index
        aggregates.append(
            F.first(
                F.when(is_from_table, pack_struct(value_cols)), ignorenulls=True
            ).alias(state)
        )
        aggregates.append(
            unique_fingerprint_or_null(
                F.when(is_from_table, F.col(DIGEST_COLUMN))
            ).alias(f"__{state}")
        )
    is_unambiguous = all_of(
        F.isnull(state) | F.isnotnull(f"__{state}") for state in STATE_COLUMNS
    )
    return combined.groupBy(quote_names(keys)).agg(*aggregates).filter(is_unambiguous)


def _merged_column(field: StructField) -> tuple[Column, Column]:
    """Return a column's merged value and whether it is mergeable, i.e. has at most two distinct values."""
    base, a, b = (
        TypedColumn(column(state, field.name), field.dataType)
        for state in STATE_COLUMNS
    )
    a_unchanged = null_safe_equals(a, base)
    merged = F.when(a_unchanged, b.column).otherwise(a.column).alias(field.name)
    return merged, a_unchanged | null_safe_equals(b, base) | null_safe_equals(a, b)
