"""Table size estimates, row order checks, and size-based broadcast and partitioning decisions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapdiff.functions.columns import (
    TypedColumn,
    has_non_null_key,
    quote_names,
    sum_of,
    get_typed_columns,
)
from snapdiff.functions.equality import serialize_values
from snapdiff.functions.numbers import FLOAT_TYPES
from snapdiff.session import broadcast_bytes, task_rows

# Per-row overhead in a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 64

_ORDER_PRESERVING_NODE = re.compile(
    r"[ :+-]*(Project |Filter |Union |Range |LocalRelation |Relation .* parquet$)"
)
_FIXED_WIDTH_TYPES = (
    IntegralType,
    *FLOAT_TYPES,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def is_small(rows: DataFrame) -> bool:
    """Return True if Spark would auto-broadcast the DataFrame or knows it is empty. Does not trigger a job.

    The estimate is based on compressed size, so a small table can still contain a very large number of duplicates.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= max(threshold, 0)


def is_known_empty(rows: DataFrame) -> bool:
    """Return True if plan statistics show that the DataFrame is empty. Does not trigger a job."""
    return _estimated_bytes(rows) == 0


def has_deterministic_order(rows: DataFrame) -> bool:
    """Return True if a retried task is guaranteed to see its rows in the same order, as in a direct file scan."""
    plan_nodes = rows._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    return all(_ORDER_PRESERVING_NODE.match(node) for node in plan_nodes)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return True if the DataFrame fits within ``spark.snapdiff.broadcastBytes``. Runs one job to measure it."""
    total_bytes = _coalesce_if_small(rows).agg(F.sum(_row_bytes(rows))).first()[0]
    return (total_bytes or 0) <= broadcast_bytes(rows.sparkSession)


def measure_join_side(rows: DataFrame, keys: Sequence[str]) -> tuple[bool, int]:
    """Return whether the DataFrame is small enough to broadcast, and the maximum row count of any non-null key."""
    key_hash = F.when(has_non_null_key(keys), F.xxhash64(*quote_names(keys))).alias(
        "key"
    )
    key_stats = (
        _coalesce_if_small(rows)
        .groupBy(key_hash)
        .agg(F.sum(_row_bytes(rows)), F.count("*"))
    )
    total_bytes, max_key_rows = (
        key_stats.toDF("key", "size", "rows")
        .selectExpr("sum(size)", "max(nvl2(key, rows, 0))")
        .collect()[0]
    )
    return (total_bytes or 0) <= broadcast_bytes(rows.sparkSession), max_key_rows or 0


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``lookup_df``, if a broadcast semi join can do so without a shuffle.

    This prunes a large table before a join with a small one. If the lookup keys are too large
    to broadcast, the input is returned unchanged and the downstream join does the filtering.
    """
    lookup_keys = lookup_df.select(quote_names(keys))
    if is_small(rows) or not fits_broadcast(lookup_keys):
        return rows
    return rows.join(F.broadcast(lookup_keys), list(keys), "left_semi").select(
        quote_names(rows.columns)
    )


def required_task_count(rows: DataFrame, count: int) -> int:
    """Return the number of tasks needed for ``count`` rows, at ``spark.snapdiff.taskRows`` rows per task."""
    return math.ceil(count / task_rows(rows.sparkSession))


def sized_repartition(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the approximate row ``count``.

    AQE coalesces partitions by compressed size, which can give a task millions of narrow rows, and each sort
    in that task holds a copy of them. AQE only picks the partition count if all rows would fit in one task.
    """
    num_tasks = required_task_count(rows, count)
    if num_tasks <= 1:
        return rows.repartition(*quote_names(keys))
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism),
        *quote_names(keys),
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``. PySpark has no public accessor for it."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that it aggregates in a single stage, without a shuffle."""
    return rows.coalesce(1) if is_small(rows) else rows


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in bytes. Fixed-width values are not referenced, so they need not be read or computed."""
    leaves = list(_leaf_values(get_typed_columns(rows, rows.columns)))
    variable_sizes = (
        F.octet_length(serialize_values([leaf]))
        for leaf in leaves
        if not isinstance(leaf.type, _FIXED_WIDTH_TYPES)
    )
    return sum_of(variable_sizes) + (ROW_OVERHEAD_BYTES + 8 * len(leaves))


def _leaf_values(values: Iterable[TypedColumn]) -> Iterator[TypedColumn]:
    for value in values:
        if isinstance(value.type, StructType):
            yield from _leaf_values(
                TypedColumn(value.column[field.name], field.dataType)
                for field in value.type
            )
        else:
            yield value
