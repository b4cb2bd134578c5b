"""Schema alignment for two tables whose column order and types may have drifted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from snapdiff.functions.columns import (
    TypedColumn,
    column,
    columns_except,
    get_typed_columns,
)
from snapdiff.functions.digest import DIGEST_COLUMN, fingerprint
from snapdiff.functions.equality import NESTED_TYPES, to_canonical_text
from snapdiff.functions.numbers import safe_cast, parse_number
from snapdiff.operators.validation import check_comparison, require_columns


@dataclass(frozen=True)
class AlignedTable:
    """One side of a comparison, with its keys and compared values cast to types common to both tables."""

    rows: DataFrame
    keys: dict[str, Column]
    values: dict[str, TypedColumn]

    def fingerprinted(self, *columns: Column) -> DataFrame:
        """Select the keys, the fingerprint of the compared values, and any additional ``columns``."""
        keys = [key.alias(name) for name, key in self.keys.items()]
        return self.rows.select(
            *keys, fingerprint(self.values.values()).alias(DIGEST_COLUMN), *columns
        )


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between two schemas. ``retyped`` maps a column to its previous and current type."""

    added: list[str]
    dropped: list[str]
    retyped: dict[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def schema_drift(prev: DataFrame, curr: DataFrame) -> SchemaDrift:
    """Detect added, dropped and retyped columns by comparing schemas, without reading data."""
    old_types = dict(prev.dtypes)
    new_types = dict(curr.dtypes)
    return SchemaDrift(
        added=[name for name in new_types if name not in old_types],
        dropped=[name for name in old_types if name not in new_types],
        retyped={
            name: (old_types[name], dtype)
            for name, dtype in new_types.items()
            if old_types.get(name, dtype) != dtype
        },
    )


def align_schemas(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    allow_added_columns: bool = False,
) -> tuple[AlignedTable, AlignedTable]:
    """Validate the comparison inputs and align the columns by name.

    The compared columns are the current table's non-key columns that are not ignored. Columns found only
    in the previous table are skipped. Added columns, if allowed, are treated as null in the previous table.
    """
    check_comparison(prev, curr, keys, ignore, allow_added_columns)
    old_types, new_types = (
        {field.name: field.dataType for field in df.schema} for df in (prev, curr)
    )

    def get_column_pair(name: str) -> tuple[TypedColumn, TypedColumn]:
        new = TypedColumn(column(name), new_types[name])
        if name not in old_types:
            return TypedColumn(F.lit(None).cast(new.type), new.type), new
        return TypedColumn(new.column, old_types[name]), new

    old_side = AlignedTable(prev, {}, {})
    new_side = AlignedTable(curr, {}, {})
    for name in keys:
        old_side.keys[name], new_side.keys[name] = _coerce_join_keys(
            *get_column_pair(name)
        )
    for name in columns_except(curr, [*keys, *ignore]):
        old_side.values[name], new_side.values[name] = coerce_to_common_type(
            *get_column_pair(name)
        )
    return old_side, new_side


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    A value that does not fit its target type fails the job, regardless of ANSI mode.
    """
    require_columns(
        df.columns,
        schema.names,
        "missing_column",
        "the rows lack columns of the target layout",
    )
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    values = get_typed_columns(df, schema.names)
    return df.select(
        [
            _cast_or_raise(value, field)
            for value, field in zip(values, schema.toNullable())
        ]
    )


def coerce_to_common_type(
    old: TypedColumn, new: TypedColumn
) -> tuple[TypedColumn, TypedColumn]:
    """Cast mismatched types to long if both are integers, otherwise to string: 4 equals '4', but not '04'."""
    if _same_type(old, new):
        return old, new
    common_type = LongType() if _both_integers(old, new) else StringType()

    def widen(value: TypedColumn) -> TypedColumn:
        return TypedColumn(
            (
                to_canonical_text(value)
                if isinstance(value.type, NESTED_TYPES)
                else value.column.cast(common_type)
            ),
            common_type,
        )

    return widen(old), widen(new)


def _cast_or_raise(value: TypedColumn, target: StructField) -> Column:
    converted = safe_cast(value, target.dataType)
    if converted is value.column:
        return converted
    error = F.raise_error(
        f"{target.name} has a value that does not fit {target.dataType.simpleString()}"
    )
    return F.when(value.column.isNotNull(), F.coalesce(converted, error)).alias(
        target.name
    )


def _coerce_join_keys(old: TypedColumn, new: TypedColumn) -> tuple[Column, Column]:
    """Cast join keys to a common type, so that '0042' matches 42. Keys that cannot be cast never match."""
    if _same_type(old, new):
        return old.column, new.column
    if _both_integers(old, new):
        return old.column.cast("bigint"), new.column.cast("bigint")
    if isinstance(new.type, StringType):
        return old.column, _cast_key(new, old.type)
    return _cast_key(old, new.type), new.column


def _cast_key(key: TypedColumn, target: DataType) -> Column:
    if isinstance(key.type, StringType) and isinstance(target, NumericType):
        return parse_number(F.trim(key.column), target)
    return safe_cast(key, target)


def _same_type(old: TypedColumn, new: TypedColumn) -> bool:
    return old.type.simpleString() == new.type.simpleString()


def _both_integers(old: TypedColumn, new: TypedColumn) -> bool:
    return isinstance(old.type, IntegralType) and isinstance(new.type, IntegralType)
