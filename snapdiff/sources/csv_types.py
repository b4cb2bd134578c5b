"""CSV type inference across two snapshots, and value normalization to match a CSV round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from snapdiff.functions.columns import (
    array_literal,
    column,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.numbers import (
    DECIMAL_PATTERN,
    FLOAT_TYPES,
    normalize_decimal_text,
    safe_cast,
    normalize_negative_zero,
)

# Inferred column types, ordered from narrowest to widest.
KINDS = ("empty", "integer", "decimal", "text")
_EMPTY, _INTEGER, _DECIMAL, _TEXT = range(len(KINDS))

_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def profile_columns(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Profile both tables in a single pass, returning one row per string column of ``curr``.

    - ``position`` and ``column_name``.
    - ``prev_type``, ``curr_type``, ``common_type``: the narrowest of ``KINDS`` that fits each table, and both.
    - ``text_fields``: the number of non-null, non-numeric values.
    - ``whole_digits``, ``scale``: the digits required before and after the decimal point.
    - ``prev_rows``, ``curr_rows``: the row count of each table.
    """
    exploded = F.posexplode(F.array(quote_names(curr.columns))).alias(
        "position", "field"
    )
    fields = prev.select(F.lit(True).alias("is_prev"), exploded).union(
        curr.select(F.lit(False), exploded)
    )
    # A null placeholder that belongs to neither snapshot gives every column a row, even for empty input.
    placeholders = curr.sparkSession.range(
        len(curr.columns), numPartitions=1
    ).selectExpr("int(id) AS position")

    # Pre-aggregate by length and decimal point position. The first-character check skips the regex for most text.
    field = F.col("field")
    is_number = field.between("+", ":") & field.rlike(DECIMAL_PATTERN)
    dot_pos = F.when(is_number, F.instr(field, ".")).alias("point")
    grouped_fields = fields.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "position", "is_prev", F.octet_length(field).alias("length"), dot_pos
    )

    length, dot_pos, count, is_prev = (
        F.col(name) for name in ("length", "point", "count", "is_prev")
    )
    type_id = (
        F.when(length.isNull(), _EMPTY)
        .when(dot_pos == 0, _INTEGER)
        .when(dot_pos > 0, _DECIMAL)
        .otherwise(_TEXT)
    )

    def get_widest_type(condition: Column) -> Column:
        return array_literal(KINDS, "string")[
            F.max(F.when(condition, type_id).otherwise(_EMPTY))
        ]

    return (
        grouped_fields.count()
        .groupBy("position")
        .agg(
            array_literal(curr.columns, "string")[F.col("position")].alias(
                "column_name"
            ),
            get_widest_type(is_prev).alias("prev_type"),
            get_widest_type(~is_prev).alias("curr_type"),
            get_widest_type(F.lit(True)).alias("common_type"),
            F.sum(F.when(type_id == _TEXT, count).otherwise(0)).alias("text_fields"),
            F.max(
                F.when(dot_pos == 0, length).when(dot_pos > 0, dot_pos - 1).otherwise(0)
            ).alias("whole_digits"),
            F.max(F.when(dot_pos > 0, length - dot_pos).otherwise(0)).alias("scale"),
            F.sum(F.when(is_prev, count).otherwise(0)).alias("prev_rows"),
            F.sum(F.when(~is_prev, count).otherwise(0)).alias("curr_rows"),
        )
    )


def type_drift(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Report each string column's inferred type per snapshot, common type and count of non-numeric values."""
    return profile_columns(prev, curr).select(
        "column_name", "prev_type", "curr_type", "common_type", "text_fields"
    )


def inferred_column(profile: Row) -> Column:
    """Cast a string column to the narrowest lossless type, based on its profile row."""
    raw_col = column(profile.column_name)
    precision = profile.whole_digits + profile.scale
    if profile.common_type in ("empty", "text"):
        typed_col = raw_col
    elif profile.common_type == "integer" and precision <= _BIGINT_DIGITS:
        typed_col = raw_col.cast("bigint")
    elif precision <= _DECIMAL_DIGITS:
        typed_col = raw_col.cast(DecimalType(precision, profile.scale))
    else:
        typed_col = normalize_decimal_text(raw_col)
    return typed_col.alias(profile.column_name)


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types. Values that cannot be cast become null."""
    values = get_typed_columns(df, schema.names)
    return df.withColumns(
        {
            field.name: safe_cast(value, field.dataType)
            for field, value in zip(schema, values)
        }
    )


def normalize_for_csv(df: DataFrame) -> DataFrame:
    """Normalize values that CSV does not preserve: empty strings and NaN become null, and -0.0 becomes 0.0."""
    normalized_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            normalized_cols[field.name] = F.nullif(column(field.name), F.lit(""))
        elif isinstance(field.dataType, FLOAT_TYPES):
            normalized_cols[field.name] = F.when(
                ~F.isnan(column(field.name)),
                normalize_negative_zero(column(field.name)),
            )
    return df.withColumns(normalized_cols)
