"""Reports on a run's changes: change rates by group, control total reconciliation, and orphaned references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import any_of, column, has_non_null_key, quote_names
from snapdiff.labels import (
    DELETE,
    FLAG,
    INSERT,
    UNCHANGED,
    UPDATE,
    flag_counts,
    has_flag,
)
from snapdiff.operators.pairing import pair_images


def change_rate_rollup(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count keys per change type and compute the ``change_rate`` at each rollup level of ``by``.

    ``level`` is the number of grouping columns in use. A deleted key is attributed to its previous group.
    """
    is_deleted = has_flag(DELETE)
    group_cols = [
        F.when(is_deleted, column("before", name))
        .otherwise(column("after", name))
        .alias(name)
        for name in by
    ]
    flags = pair_images(prev, curr, keys, columns=by).select(*group_cols, FLAG)
    rolled_up = flags.rollup(quote_names(by)).agg(
        (len(by) - F.bit_count(F.grouping_id())).alias("level"),
        *flag_counts(INSERT, UPDATE, DELETE, UNCHANGED),
        (F.count_if(~has_flag(UNCHANGED)) / F.count("*")).alias("change_rate"),
    )
    return rolled_up.selectExpr("level", "* EXCEPT (level)")


def control_total_bridge(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str], by: str, amount: str
) -> DataFrame:
    """Reconcile the opening and closing totals of ``amount`` for each group.

    Invariant: closing = opening + inserted - deleted + moved_in - moved_out + adjusted. Each key contributes
    an opening entry to its previous group and a closing entry to its current group.
    """
    is_closing = F.col("closing")

    def get_entry_value(name: str) -> Column:
        return F.when(is_closing, column("after", name)).otherwise(
            column("before", name)
        )

    movement = (
        F.when(has_flag(INSERT), "inserted")
        .when(has_flag(DELETE), "deleted")
        .when(column("before", by).eqNullSafe(column("after", by)), "stayed")
        .when(is_closing, "moved_in")
        .otherwise("moved_out")
    )
    entries = (
        pair_images(prev, curr, keys, columns=[by, amount])
        .withColumn("closing", F.explode(F.lit([False, True])))
        .filter("IF(closing, curr_rows, prev_rows) > 0")
        .select(
            get_entry_value(by).alias("group"),
            get_entry_value(amount).alias("amount"),
            movement.alias("movement"),
            is_closing,
        )
    )
    value = F.col("amount")
    movement_type = F.col("movement")
    line_items = {
        "opening": F.when(~is_closing, value),
        **{
            name: F.when(movement_type == name, value)
            for name in ("inserted", "deleted", "moved_in", "moved_out")
        },
        "adjusted": F.when(
            movement_type == "stayed", F.when(is_closing, value).otherwise(-value)
        ),
        "closing": F.when(is_closing, value),
    }
    totals = [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in line_items.items()
    ]
    return entries.groupBy(F.col("group").alias(by)).agg(*totals)


def orphaned_by_deletes(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    child_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Find deleted keys that are still referenced, using a single aggregation over all tables.

    Each of ``child_tables`` must contain only its foreign key columns, in key order, and yields one count column.
    """
    tables = {
        "__prev": prev.select(quote_names(keys)),
        "__curr": curr.select(quote_names(keys)),
        **child_tables,
    }
    tagged_tables = [
        table.toDF(*keys).withColumn("__table", F.lit(i))
        for i, table in enumerate(tables.values())
    ]
    counts = [
        F.count_if(F.col("__table") == i).alias(name) for i, name in enumerate(tables)
    ]
    return (
        reduce(DataFrame.union, tagged_tables)
        .filter(has_non_null_key(keys))
        .groupBy(quote_names(keys))
        .agg(*counts)
        .filter("__prev > 0 AND __curr = 0")
        .filter(any_of(column(name) > 0 for name in child_tables))
        .drop("__prev", "__curr")
    )
