"""Row deduplication and replication that scale to tables with heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import columns_except, pack_struct, quote_names
from snapdiff.operators.skew import NO_KEY, HotKeys, HotPairs
from snapdiff.session import shuffle_partitions

# Maximum number of copies of a row that a task generates per chunk.
REPEAT_CHUNK_ROWS = 10_000


def may_have_heavy_duplicates(hot_keys: HotKeys | HotPairs) -> bool:
    """Return True if any key other than ``NO_KEY`` is hot, meaning its rows may be heavily duplicated."""
    return bool(hot_keys.keys() - {NO_KEY})


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per combination of ``keys``, using partial aggregation to drop duplicates before the shuffle.

    Equivalent to ``dropDuplicates(keys)``, but twice as fast on wide rows because it aggregates a single struct.
    """
    first_values = F.first(pack_struct(columns_except(df, keys))).alias("__rest")
    return (
        df.groupBy(quote_names(keys))
        .agg(first_values)
        .select("*", "__rest.*")
        .selectExpr(quote_names(df.columns))
    )


def deduplicate_for_window(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], flooded: bool
) -> DataFrame:
    """Deduplicate on ``partition_by`` and ``order_by`` ahead of window functions with the same window spec.

    Normally this shares the shuffle and sort of those windows. Set ``flooded`` if rows may be heavily
    duplicated, to use :func:`deduplicate` at the cost of an extra shuffle.
    """
    if flooded:
        return deduplicate(df, [*partition_by, *order_by])
    window = Window.partitionBy(quote_names(partition_by)).orderBy(
        quote_names(order_by)
    )
    flagged = df.withColumn(
        "__is_copy",
        F.lag(pack_struct(order_by)).over(window).eqNullSafe(pack_struct(order_by)),
    )
    return flagged.filter("NOT __is_copy").drop("__is_copy")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, spreading large counts across tasks."""
    chunks = df.withColumn(
        "__lot",
        F.explode(
            F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(REPEAT_CHUNK_ROWS))
        ),
    )
    chunks = chunks.repartition(shuffle_partitions(df.sparkSession))
    chunk_size = F.least(F.col(count_column) - F.col("__lot"), F.lit(REPEAT_CHUNK_ROWS))
    return chunks.withColumn("__lot", F.explode(F.sequence(F.lit(1), chunk_size))).drop(
        "__lot", "__place", count_column
    )
