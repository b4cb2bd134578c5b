"""Column-level diffs of updated rows, and element-level diffs of their nested columns.

These operators only compare keys that resolve to a single row on each side; see :func:`pair_images`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from snapdiff.functions.columns import TypedColumn, array_literal, quote_names
from snapdiff.functions.equality import to_display_text, null_safe_equals
from snapdiff.labels import UNCHANGED, UPDATE, change_flag, has_flag
from snapdiff.operators.pairing import pair_images, paired_values


def cell_changes(prev: DataFrame, curr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and changed column, with ``column_name``, ``old_value`` and ``new_value`` as strings."""
    updates = pair_images(prev, curr, keys, "inner").filter(has_flag(UPDATE))
    return updates.select(*quote_names(keys), F.inline(changed_cells(updates)))


def changed_cells(pairs: DataFrame) -> Column:
    """Return an array of the cells that differ between each row's ``before`` and ``after`` images."""
    cells = [
        F.when(
            ~null_safe_equals(old, new),
            F.array(F.lit(name), to_display_text(old), to_display_text(new)),
        )
        for name, (old, new) in paired_values(pairs).items()
    ]
    return F.transform(
        F.array_compact(F.array(cells)),
        lambda cell: F.struct(
            cell[0].alias("column_name"),
            cell[1].alias("old_value"),
            cell[2].alias("new_value"),
        ),
    )


def column_change_profile(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count, per column, the ``compared`` keys and those whose value was ``filled``, ``cleared`` or ``altered``.

    ``sole_change`` counts the keys where only that column changed. Each key is first encoded as a pattern
    with one character per column, so the per-column work runs once per pattern instead of once per key.
    """
    pairs = pair_images(prev, curr, keys, "inner")
    values = paired_values(pairs)
    change_codes = [
        F.when(null_safe_equals(old, new), ".")
        .when(F.isnull(old.column), "f")
        .when(F.isnull(new.column), "c")
        .otherwise("a")
        for old, new in values.values()
    ]
    patterns = pairs.groupBy(F.concat(*change_codes).alias("pattern")).agg(
        F.count("*").alias("keys")
    )
    # Add an empty, zero-count pattern so that every column gets a row even if no keys were compared.
    patterns = patterns.union(
        pairs.sparkSession.sql("SELECT '' AS pattern, 0L AS keys")
    )
    cells = patterns.select(
        "*",
        F.posexplode(array_literal(values, "string")).alias("position", "column_name"),
    )
    change_code = F.expr("substr(pattern, position + 1, 1)")
    is_sole_change = F.expr("length(replace(pattern, '.')) = 1")
    conditions = {
        "compared": F.lit(True),
        "filled": change_code == "f",
        "cleared": change_code == "c",
        "altered": change_code == "a",
        "sole_change": (change_code != ".") & is_sole_change,
    }
    counts = [
        F.sum(F.when(condition, F.col("keys")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return cells.groupBy("column_name").agg(*counts)


def element_changes(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, nested column and ``element`` that was inserted, deleted or updated.

    Elements are the distinct non-null entries of an array, the keys of a map, or the non-null fields
    of a struct. Only keys with exactly one row on each side are compared.
    """
    selected_columns = quote_names([*keys, *columns])
    pairs = pair_images(
        prev.select(selected_columns), curr.select(selected_columns), keys, "inner"
    )
    updates = pairs.filter(has_flag(UPDATE)).filter("prev_rows = 1 AND curr_rows = 1")
    sides = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(is_old).alias("is_old"),
            _elements(name, value).alias("all"),
        )
        for name, values in paired_values(updates).items()
        for is_old, value in zip((True, False), values)
    ]
    elements = updates.select(*quote_names(keys), F.inline(F.array(sides))).select(
        "*", F.inline("all")
    )

    is_old, value = F.col("is_old"), F.col("value")
    old_value = F.max(F.when(is_old, value))
    new_value = F.max(F.when(~is_old, value))
    flag = change_flag(
        F.bool_or(is_old), F.bool_or(~is_old), old_value.eqNullSafe(new_value)
    )
    return (
        elements.groupBy(*quote_names(keys), "column_name", "element")
        .agg(flag, old_value.alias("old_value"), new_value.alias("new_value"))
        .filter(~has_flag(UNCHANGED))
    )


def _elements(name: str, nested: TypedColumn) -> Column:
    """Convert an array, map or struct into an array of (``element``, ``value``) string pairs."""
    column, dtype = nested

    def make_entry(element: TypedColumn, value: TypedColumn) -> Column:
        return F.struct(
            to_display_text(element).alias("element"),
            to_display_text(value).alias("value"),
        )

    def make_array_entry(item: Column) -> Column:
        return make_entry(
            TypedColumn(item, dtype.elementType), TypedColumn(item, dtype.elementType)
        )

    def make_map_entry(item: Column) -> Column:
        return make_entry(
            TypedColumn(item["key"], dtype.keyType),
            TypedColumn(item["value"], dtype.valueType),
        )

    match dtype:
        case ArrayType():
            return F.transform(F.array_compact(column), make_array_entry)
        case MapType():
            return F.transform(F.map_entries(column), make_map_entry)
        case StructType():
            fields = [
                make_entry(
                    TypedColumn(F.lit(f.name), StringType()),
                    TypedColumn(column[f.name], f.dataType),
                )
                for f in dtype
            ]
            return F.filter(F.array(fields), lambda field: field["value"].isNotNull())
        case _:
            raise ValueError(
                f"{name} is not a list, map or struct of the same type in both tables"
            )
