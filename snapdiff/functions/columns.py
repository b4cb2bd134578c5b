"""Helpers for referencing columns with special characters in their names, and expressions shared across operators."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


class TypedColumn(NamedTuple):
    """A column expression and its type, for functions whose logic depends on the type."""

    column: Column
    type: DataType


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote names with backticks so that Spark does not parse dots as nested field access."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def column(*path: str) -> Column:
    """Return the column or nested field at ``path``, quoting each component."""
    return F.col(".".join(quote_names(path)))


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct."""
    return F.struct(*quote_names(names))


def get_typed_columns(df: DataFrame, names: Iterable[str]) -> list[TypedColumn]:
    """Return the named columns with their data types."""
    types = {field.name: field.dataType for field in df.schema}
    return [TypedColumn(column(name), types[name]) for name in names]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``, in schema order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark's hash functions accept."""
    return quote_names(
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, or return true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, or return false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum the terms, or return 0 if there are none."""
    return _tree_reduce(operator.add, list(terms) or [F.lit(0)])


def is_true(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_ascii(text: Column) -> Column:
    """Return true where the string contains only single-byte characters."""
    return F.octet_length(text) == F.length(text)


def has_non_null_key(keys: Iterable[str]) -> Column:
    """Return true where all key columns are non-null."""
    return all_of(F.isnotnull(name) for name in quote_names(keys))


def date_literal(value: date | None) -> Column:
    """Build a date literal. ``F.lit`` uses Java's legacy calendar and fails on sentinels such as 0001-01-01."""
    return F.lit(value.isoformat() if value else None).cast("date")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``F.lit`` makes several JVM calls per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def search_sorted_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are <= ``value`` using binary search. Return 0 for null."""
    strides = [1 << bit for bit in reversed(range(length.bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, position + stride - 1) <= value, position + stride
        ).otherwise(position)

    return F.aggregate(array_literal(strides, "int"), F.lit(0), advance)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expr))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree, since a linear chain would overflow the analyzer's stack on wide tables."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )
