"""Approximate quantiles of the changes in a numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import array_literal, column, quote_names
from snapdiff.operators.alignment import align_schemas
from snapdiff.operators.copies import may_have_heavy_duplicates
from snapdiff.operators.skew import balanced_join, find_hot_pairs

# Number of evenly spaced quantiles used to summarize a distribution.
QUANTILE_POINTS = 200


def delta_quantiles(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    amount: str,
    by: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute quantiles of the ``amount`` delta per current group, over matched row pairs where it changed.

    ``pair_count`` is exact, and the rank error is at most about 0.5%.
    """
    old, new = (
        side.rows.withColumns(side.keys) for side in align_schemas(prev, curr, keys)
    )
    hot_keys = find_hot_pairs(new, old, keys)
    pre_aggregate = may_have_heavy_duplicates(hot_keys)
    left = _with_weights(
        new.select(
            *quote_names(keys),
            column(amount).alias("__new"),
            column(by).alias("__group"),
        ),
        pre_aggregate,
    )
    right = _with_weights(
        old.select(*quote_names(keys), column(amount).alias("__old")), pre_aggregate
    )
    deltas = (
        balanced_join(
            left,
            right.withColumnRenamed("__rows", "__old_rows"),
            keys,
            "inner",
            None if pre_aggregate else hot_keys,
        )
        .filter("__new != __old")
        .selectExpr(
            "__group AS group",
            "__new - __old AS value",
            "__old_rows * __rows AS weight",
        )
    )
    return weighted_quantiles(deltas, percents).toDF(
        by, "pct", "pair_count", f"{amount}_delta"
    )


def weighted_quantiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate weighted quantiles from (``group``, ``value``, ``weight``) rows.

    Returns ``group``, ``pct``, the ``total`` weight and the ``value`` at that percentile.

    Spark's quantile sketch does not support weights, so each row is added to one sketch per set bit of its
    weight. A group's sketches (at most 63) are then merged using evenly spaced quantiles of known weight.
    """
    weight_bits = df.selectExpr(
        "*", "explode(sequence(0, length(bin(weight)) - 1)) AS digit"
    )
    probabilities = array_literal(
        ((i + 0.5) / QUANTILE_POINTS for i in range(QUANTILE_POINTS)), "double"
    )
    grouped_by_bit = weight_bits.filter("getbit(weight, digit) = 1").groupBy(
        "group", "digit"
    )
    points = grouped_by_bit.agg(
        F.percentile_approx("value", probabilities, 5 * QUANTILE_POINTS).alias(
            "points"
        ),
        F.expr("shiftleft(count(*), digit) AS weight"),
    )
    group_window = Window.partitionBy("group")
    cumulative_weight = F.sum(F.col("weight") / QUANTILE_POINTS).over(
        group_window.orderBy("value")
    )
    return (
        points.withColumn("total", F.sum("weight").over(group_window))
        .withColumn("value", F.explode("points"))
        .withColumn("reached", 100 * cumulative_weight / F.col("total"))
        .withColumn("pct", F.explode(array_literal(percents, "int")))
        .groupBy("group", "pct", "total")
        .agg(
            F.expr(
                "coalesce(min(IF(reached >= pct, value, NULL)), max(value)) AS value"
            )
        )
    )


def _with_weights(df: DataFrame, pre_aggregate: bool) -> DataFrame:
    """Add the ``__rows`` weight column. With ``pre_aggregate``, collapse duplicates into counts to avoid join fan-out."""
    if pre_aggregate:
        return df.groupBy(quote_names(df.columns)).agg(F.count("*").alias("__rows"))
    return df.withColumn("__rows", F.lit(1).cast("bigint"))
