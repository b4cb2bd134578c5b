"""Detailed audits that report which columns changed and whether the change is significant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from snapdiff.functions.columns import (
    TypedColumn,
    all_of,
    any_of,
    column,
    is_true,
    quote_names,
)
from snapdiff.functions.digest import NULL_TEXT, SEPARATOR, delimited_text, fingerprint
from snapdiff.functions.equality import NESTED_TYPES, Tolerance, null_safe_equals
from snapdiff.labels import FLAG, UNCHANGED, UPDATE, change_flag, has_flag
from snapdiff.operators.alignment import align_schemas
from snapdiff.operators.comparison import CARRIED, IN_CURR, IN_PREV, Comparison

_UNBOUNDED_TYPES = (StringType, BinaryType, *NESTED_TYPES)
# Types whose string representation is lossless and never contains the separator or the null placeholder.
_PLAIN_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def audit_with_changed_columns(comparison: Comparison) -> DataFrame:
    """Return the audit with ``changed_columns``: each update's changed column names, comma-separated in schema order."""
    joined = comparison.matches(
        "left", carry=_column_fingerprints(comparison.prev.values)
    )
    joined = joined.withColumn(
        "__changed",
        F.when(F.col(IN_PREV), _changed_column_names(comparison.curr.values)),
    )
    flag = change_flag(F.col(IN_PREV), F.col(IN_CURR), F.col("__changed") == "")
    return joined.select(
        *quote_names(comparison.columns),
        flag,
        F.nullif("__changed", F.lit("")).alias("changed_columns"),
    )


def audit_with_added_columns(comparison: Comparison) -> DataFrame:
    """Return the audit with ``only_added``, which is true for updates that differ only in newly added columns."""
    prev = comparison.prev.values
    curr = comparison.curr.values
    shared_columns = [name for name in curr if name not in comparison.drift.added]
    joined = comparison.matches(
        "left", carry=fingerprint(prev[name] for name in shared_columns)
    )
    shared_values_match = is_true(
        F.col(CARRIED) == fingerprint(curr[name] for name in shared_columns)
    )
    has_added_values = any_of(
        value.column.isNotNull()
        for name, value in curr.items()
        if name not in shared_columns
    )
    return joined.select(
        *quote_names(comparison.columns),
        change_flag(
            F.col(IN_PREV), F.col(IN_CURR), shared_values_match & ~has_added_values
        ),
        (shared_values_match & has_added_values).alias("only_added"),
    )


def tolerant_audit(
    comparison: Comparison, tolerance: Tolerance | None = None
) -> DataFrame:
    """Return the audit under a tolerance, with ``cosmetic`` true for pairs that differ but are within tolerance.

    Approximate equality is not transitive, so it cannot be checked with a digest and the previous values
    must be shuffled. This does allow strings to be normalised only where the raw values differ.
    """
    tolerance = tolerance or Tolerance()
    prev_values = F.struct(
        [value.column.alias(name) for name, value in comparison.prev.values.items()]
    )
    column_pairs = [
        (TypedColumn(column(CARRIED, name), new.type), new)
        for name, new in comparison.curr.values.items()
    ]
    is_close = all_of(tolerance.close_enough(old, new) for old, new in column_pairs)
    is_identical = all_of(null_safe_equals(old, new) for old, new in column_pairs)
    flagged = comparison.matches("left", carry=prev_values).select(
        "*", change_flag(F.col(IN_PREV), F.col(IN_CURR), is_close)
    )
    return flagged.select(
        *quote_names(comparison.columns),
        FLAG,
        (has_flag(UNCHANGED) & ~is_identical).alias("cosmetic"),
    )


def delimited_false_negatives(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updates that the delimited digest misclassifies as unchanged, with their ``changed_columns``.

    Both rows of such a pair contain a value with an ambiguous string representation, so all other rows
    are filtered out at the scan. The delimited string is then added to the join key, so that only
    colliding pairs are generated.
    """
    candidates = []
    for side in align_schemas(prev, curr, keys):
        values = side.values.values()
        ambiguous_rows = side.rows.filter(any_of(map(_is_ambiguous_as_text, values)))
        candidates.append(
            ambiguous_rows.withColumn("__delimited", delimited_text(values))
        )
    comparison = Comparison(*candidates, [*keys, "__delimited"])
    pairs = comparison.differing_matches(
        carry=_column_fingerprints(comparison.prev.values)
    )
    changed_columns = _changed_column_names(comparison.curr.values).alias(
        "changed_columns"
    )
    return pairs.select(
        *quote_names(comparison.columns), F.lit(UPDATE).alias(FLAG), changed_columns
    ).drop("__delimited")


def _is_ambiguous_as_text(value: TypedColumn) -> Column:
    if isinstance(value.type, StringType):
        return (
            value.column.isNull()
            | (value.column == NULL_TEXT)
            | value.column.contains(SEPARATOR)
        )
    return F.lit(not isinstance(value.type, _PLAIN_TYPES))


def _column_fingerprints(values: Mapping[str, TypedColumn]) -> Column:
    """Build a compact struct for comparing rows column by column.

    Fixed-width values are stored as is; string, binary and nested values are replaced by their fingerprints.
    """
    return F.struct(
        [
            (
                fingerprint([value])
                if isinstance(value.type, _UNBOUNDED_TYPES)
                else value.column
            ).alias(name)
            for name, value in values.items()
        ]
    )


def _changed_column_names(values: Mapping[str, TypedColumn]) -> Column:
    """Return the comma-separated names of the columns that differ from their value or fingerprint in ``CARRIED``."""
    changed_names = []
    for name, value in values.items():
        prev_column = column(CARRIED, name)
        if isinstance(value.type, _UNBOUNDED_TYPES):
            changed_names.append(F.when(prev_column != fingerprint([value]), name))
        else:
            changed_names.append(
                F.when(
                    ~null_safe_equals(TypedColumn(prev_column, value.type), value), name
                )
            )
    return F.concat_ws(",", *changed_names)
