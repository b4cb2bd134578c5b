"""Validate, parse and format numeric strings, with the same results whether ANSI mode is on or off."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from snapdiff.functions.columns import TypedColumn, is_ascii

FLOAT_TYPES = (FloatType, DoubleType)
# Fits any 64-bit integer and uses the remaining precision for the scale.
_WIDE_DECIMAL = DecimalType(38, 19)

# Full-string patterns for optionally signed ASCII digits. The decimal pattern also allows a fractional part.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def parse_number(text: Column, target_type: NumericType) -> Column:
    """Parse a number in plain decimal notation. Return null for other strings or if it does not fit ``target_type``."""
    number = text.try_cast(target_type)
    if isinstance(target_type, FLOAT_TYPES):
        number = normalize_negative_zero(number)
    return F.when(
        text.rlike(
            INTEGER_PATTERN
            if isinstance(target_type, IntegralType)
            else DECIMAL_PATTERN
        ),
        number,
    )


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0, leaving other floating-point values unchanged."""
    return number + F.lit(0).cast("float")


def normalize_decimal_text(text: Column) -> Column:
    """Convert a decimal string of any length to canonical form: ``+007.50`` becomes ``7.5``."""
    no_padding = F.regexp_replace(text, r"\A(?:\+|(-))?0*(?=[0-9])", "$1")
    no_trailing_zeros = F.regexp_replace(
        no_padding, r"(?:\.0+|(\.[0-9]*[1-9])0+)\z", "$1"
    )
    return F.regexp_replace(no_trailing_zeros, r"\A-0\z", "0")


def safe_cast(value: TypedColumn, target_type: DataType) -> Column:
    """Cast to ``target_type``, returning null if the cast fails or would truncate a fraction to an integer."""
    if value.type.simpleString() == target_type.simpleString():
        return value.column
    if isinstance(target_type, IntegralType) and isinstance(value.type, StringType):
        # Require ASCII: unlike its other casts, Spark's decimal cast also accepts non-ASCII digits.
        decimal = F.when(is_ascii(value.column), value.column.try_cast(_WIDE_DECIMAL))
        return safe_cast(TypedColumn(decimal, _WIDE_DECIMAL), target_type)
    converted = value.column.try_cast(target_type)
    if isinstance(target_type, FLOAT_TYPES) and isinstance(value.type, StringType):
        return normalize_negative_zero(converted)
    if isinstance(target_type, IntegralType) and isinstance(value.type, NumericType):
        return F.when(converted == value.column, converted)
    return converted


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip string, in Java notation (``4.0``, ``1.0E-4``).

    Before version 19, Java prints extra digits for some very large and very small values. Values in
    those ranges use the fewest significant digits (15, 16 or 17) that round-trip exactly.
    """
    *shorter, longest = (
        F.format_string(f"%.{digits - 1}E", value) for digits in (15, 16, 17)
    )
    round_trip_text = F.coalesce(
        *(F.when(text.cast("double") == value, text) for text in shorter), longest
    )
    normalized = F.regexp_replace(round_trip_text, r"(?<=[0-9])0*E\+?(-?)0*", "E$1")
    magnitude = F.abs(value)
    is_extreme = magnitude.between(1e15, sys.float_info.max) | (
        (magnitude >= sys.float_info.min) & (magnitude < 1e-3)
    )
    return F.when(is_extreme, normalized).otherwise(value.cast("string"))
