"""Equality semantics for comparing column values.

Exact equality is sensitive to case, whitespace, Unicode normalization form and the sign of zero. Null
equals only null and NaN equals NaN, at any nesting depth. Order matters for arrays but not for maps.
Timestamps are compared at microsecond precision, regardless of time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from snapdiff.functions.columns import TypedColumn, all_of, is_ascii, is_true
from snapdiff.functions.numbers import FLOAT_TYPES, format_double

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def to_canonical_text(value: TypedColumn) -> Column:
    """Return a canonical string that matches for same-typed values if and only if they are equal. Null stays null."""
    column, dtype = value
    match dtype:
        case ArrayType():
            return _joined(
                F.transform(
                    column,
                    lambda item: _quote_value(TypedColumn(item, dtype.elementType)),
                )
            )
        case MapType():
            entries = F.transform(
                F.map_entries(column),
                lambda entry: serialize_values(_unpack_map_entry(entry, dtype)),
            )
            return _joined(F.sort_array(entries))
        case StructType():
            return F.when(column.isNotNull(), serialize_values(_fields(column, dtype)))
        case VariantType():
            return F.to_json(column)
        case BinaryType():
            return F.hex(column)
        case TimestampType():
            return F.unix_micros(column).cast("string")
        case _:
            return column.cast("string")


def serialize_values(values: Iterable[TypedColumn]) -> Column:
    """Serialize values to one string, quoting each so that nulls and field boundaries are unambiguous."""
    return _joined(F.array(*map(_quote_value, values)).cast("array<string>"))


def equality_exprs(value: TypedColumn) -> list[Column]:
    """Expand a value into expressions that make Spark's built-in equality and hashing follow exact equality."""
    column, dtype = value
    match dtype:
        case FloatType() | DoubleType():
            return [column, (column == 0) & (column.cast("string") == "-0.0")]
        case ArrayType():
            items = F.transform(
                column,
                lambda item: F.struct(
                    null_safe_hash_inputs([TypedColumn(item, dtype.elementType)])
                ),
            )
            return [F.array_size(column), items]
        case MapType():
            entries = F.transform(
                F.map_entries(column),
                lambda entry: F.struct(
                    null_safe_hash_inputs(_unpack_map_entry(entry, dtype))
                ),
            )
            return [F.size(column), F.sort_array(entries)]
        case StructType():
            return [F.isnull(column), *null_safe_hash_inputs(_fields(column, dtype))]
        case VariantType() | StringType() if dtype != StringType():
            return [to_canonical_text(value)]
        case _:
            return [column]


def null_safe_hash_inputs(values: Iterable[TypedColumn]) -> list[Column]:
    """Return each value's equality expressions, prefixed with a null indicator because Spark's hashes skip nulls."""
    return [
        expr
        for value in values
        for expr in (F.isnull(value.column), *equality_exprs(value))
    ]


def null_safe_equals(left: TypedColumn, right: TypedColumn) -> Column:
    """Check whether two values of the same type are exactly equal. The result is never null."""
    return all_of(
        a.eqNullSafe(b)
        for a, b in zip(equality_exprs(left), equality_exprs(right), strict=True)
    )


def to_plain_text(value: TypedColumn) -> Column:
    """Cast a value to string, using the shortest round-trip representation for doubles."""
    if value.type == StringType():
        return value.column
    return (
        format_double(value.column)
        if isinstance(value.type, DoubleType)
        else value.column.cast("string")
    )


def to_display_text(value: TypedColumn) -> Column:
    """Format a value for display, using JSON for nested types and hex for binary."""
    if isinstance(value.type, NESTED_TYPES):
        return F.to_json(value.column)
    return (
        F.hex(value.column)
        if isinstance(value.type, BinaryType)
        else to_plain_text(value)
    )


def normalize_text(text: Column) -> Column:
    """Normalize text to NFC, lowercase it, and collapse and trim whitespace. Null becomes an empty string.

    Spark has no Unicode normalization function, so non-ASCII text is passed to its bundled ICU
    library. This keeps the data inside the JVM.
    """
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    normalized = F.when(~is_ascii(text), composed).otherwise(
        F.coalesce(text, F.lit(""))
    )
    return F.trim(F.regexp_replace(F.lower(normalized), r"[ \t-\r]+", " "))


@dataclass(frozen=True)
class Tolerance:
    """Settings for approximate value comparison.

    Attributes:
        fold_text: Normalize case, whitespace and Unicode form, and treat blank strings as equal to null.
        float_margin: Absolute tolerance for floating-point values.
    """

    fold_text: bool = True
    float_margin: float = 0.001

    def close_enough(self, left: TypedColumn, right: TypedColumn) -> Column:
        """Check whether two values of the same type are equal within tolerance. The result is never null."""
        exact_match = null_safe_equals(left, right)
        if self.fold_text and isinstance(left.type, StringType):
            return exact_match | (
                normalize_text(left.column) == normalize_text(right.column)
            )
        if isinstance(left.type, FLOAT_TYPES):
            return exact_match | is_true(
                F.abs(left.column - right.column) <= self.float_margin
            )
        return exact_match


def _unpack_map_entry(entry: Column, dtype: MapType) -> list[TypedColumn]:
    return [
        TypedColumn(entry["key"], dtype.keyType),
        TypedColumn(entry["value"], dtype.valueType),
    ]


def _fields(struct: Column, dtype: StructType) -> list[TypedColumn]:
    return [TypedColumn(struct[field.name], field.dataType) for field in dtype]


def _quote_value(value: TypedColumn) -> Column:
    quote = F.lit('"')
    return F.concat(
        quote, F.replace(to_canonical_text(value), quote, F.lit('""')), quote
    )


def _joined(quoted_values: Column) -> Column:
    return F.array_join(quoted_values, ",", null_replacement="~")
