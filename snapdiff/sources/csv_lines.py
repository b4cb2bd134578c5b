"""Parse CSV lines into fields and validate them against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from snapdiff.functions.columns import column, evaluate_once, quote_names
from snapdiff.functions.numbers import (
    DECIMAL_PATTERN,
    FLOAT_TYPES,
    INTEGER_PATTERN,
    normalize_decimal_text,
    normalize_negative_zero,
)

_MALFORMED = "__malformed"


def split_lines(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the ``line`` column into string columns. Missing fields are null and extra fields are dropped."""
    return _with_fields(lines, column_names).select("fields.*").drop(_MALFORMED)


def check_lines(
    lines: DataFrame,
    schema: StructType,
    header: Sequence[str] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Validate ``line`` against a schema, adding the typed ``row``, a ``reason`` and the first ``bad_column``.

    ``reason`` is null for a valid line, otherwise ``field_count``, ``bad_number`` or ``bad_value``. Numbers
    must be optionally signed digits that fit in 64 bits; fractional types also allow a decimal point and
    digits. ``header`` sets the field order. With ``exact``, floating-point columns are returned as canonical
    decimal strings to preserve full precision.
    """
    parsed_df = _with_fields(lines, header or schema.names)
    raw_cols = {name: column("fields", name) for name in schema.names}
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    failures = [
        F.when(~_is_valid_for_type(raw_cols[field.name], field.dataType), field.name)
        for field in cast_fields
    ]
    first_failure = F.coalesce(*failures, F.lit(None).cast("string"))
    numeric_names = [
        field.name for field in cast_fields if isinstance(field.dataType, NumericType)
    ]
    is_malformed = column("fields", _MALFORMED).isNotNull()
    bad_column = F.col("bad_column")
    reason = (
        F.when(is_malformed, "field_count")
        .when(bad_column.isin(numeric_names), "bad_number")
        .when(bad_column.isNotNull(), "bad_value")
    )
    row = F.struct(
        [
            _cast_field(raw_cols[field.name], field.dataType, exact).alias(field.name)
            for field in schema
        ]
    )
    checked_df = parsed_df.withColumn(
        "bad_column", evaluate_once(F.when(~is_malformed, first_failure))
    )
    return checked_df.select(
        *quote_names(lines.columns),
        row.alias("row"),
        reason.alias("reason"),
        bad_column,
    )


def valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the typed rows of the lines that passed validation."""
    return checked_df.filter("reason IS NULL").select("row.*")


def _with_fields(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Drop blank lines and parse the rest into a ``fields`` struct column."""
    schema_ddl = ", ".join(
        f"{name} STRING" for name in quote_names([*column_names, _MALFORMED])
    )
    fields = F.from_csv("line", schema_ddl, {"columnNameOfCorruptRecord": _MALFORMED})
    return lines.filter("trim(line) != ''").withColumn("fields", evaluate_once(fields))


def _is_valid_for_type(raw_col: Column, data_type: DataType) -> Column:
    """Check whether a field is valid for its declared type, returning null for null input."""

    def can_cast(value: Column, target_type: DataType) -> Column:
        return F.when(value.isNotNull(), value.try_cast(target_type).isNotNull())

    match data_type:
        case IntegralType():
            return raw_col.rlike(INTEGER_PATTERN) & can_cast(raw_col, data_type)
        case FloatType() | DoubleType():
            return raw_col.rlike(DECIMAL_PATTERN) & can_cast(
                F.substring_index(raw_col, ".", 1), LongType()
            )
        case DecimalType():
            return _is_valid_for_type(raw_col, DoubleType()) & can_cast(
                raw_col, data_type
            )
        case _:
            return can_cast(raw_col, data_type)


def _cast_field(raw_col: Column, data_type: DataType, exact: bool) -> Column:
    if not isinstance(data_type, FLOAT_TYPES):
        return raw_col.try_cast(data_type)
    return (
        normalize_decimal_text(raw_col)
        if exact
        else normalize_negative_zero(raw_col.try_cast(data_type))
    )
