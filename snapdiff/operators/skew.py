"""Skew-aware joins, sorts and repartitioning, for keys that hold a large share of the rows or join output.

Adaptive query execution splits only one side of an outer join, neither side of a full outer join, and nothing
when a side comes directly from an aggregation. It also detects skew by size in bytes, and duplicate rows
compress to almost nothing. Hot keys are therefore detected up front, from a sample of the key columns, and
salted explicitly. Sampling affects only partitioning; it never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import has_non_null_key, quote_names, get_typed_columns
from snapdiff.functions.digest import fingerprint
from snapdiff.operators.sizing import (
    fits_broadcast,
    has_deterministic_order,
    is_known_empty,
    is_small,
)
from snapdiff.session import hot_key_rows, shuffle_partitions
from snapdiff.sources.inline import inline_table

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS = 50
# Producing this many join pairs costs a task about as much as reading and sorting one more shuffled row.
PAIRS_PER_ROW = 100
# Salt buckets for a key at the hot key threshold. Heavier keys get more, up to the per-partition limit.
MIN_SALT_BUCKETS = 16
SALT_BUCKETS_PER_PARTITION = 8
# Sentinel hash for any key that contains null. These rows never match, so they need not be co-located.
NO_KEY = 0

_SLICE = "__slice"
_CUT = "__cut"
_COPIED = "__copied"
_LEFT_COPY = "__left_copy"
_RIGHT_COPY = "__right_copy"

HotKeys = Mapping[int, int]
"""Estimated row count of each hot key, indexed by :func:`key_hash`."""
HotPairs = Mapping[int, tuple[int, int]]
"""Estimated left and right row counts of each hot join key."""


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, or ``NO_KEY`` if any is null."""
    return F.when(has_non_null_key(keys), F.xxhash64(*quote_names(keys))).otherwise(
        NO_KEY
    )


def with_hot_key_metric(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[int, int], name: str
) -> DataFrame:
    """Add a column with each hot key's metric using a broadcast join. Other keys get null."""
    if not metrics:
        return rows.withColumn(name, F.lit(None).cast("bigint"))
    metrics_df = F.broadcast(
        inline_table(
            rows.sparkSession, metrics.items(), f"__hash bigint, {name} bigint"
        )
    )
    return (
        rows.withColumn("__hash", key_hash(keys))
        .join(metrics_df, "__hash", "left")
        .drop("__hash")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with too many rows for one task, using a single job over the key columns."""
    return {key: count for key, (count, _) in _sample_hot_keys([rows], keys).items()}


def find_hot_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> HotPairs:
    """Find the join keys with too many input rows or output pairs, using a single job over the key columns."""
    return _sample_hot_keys([left, right], keys)


def recheck_hot_keys(
    rows: DataFrame, keys: Sequence[str], prev_hot_keys: HotKeys
) -> HotKeys:
    """Return the hot keys after filtering rows or adding key columns. Resample only if a non-null key was hot."""
    return (
        find_hot_keys(rows, keys) if prev_hot_keys.keys() - {NO_KEY} else prev_hot_keys
    )


def max_salt_buckets(rows: DataFrame) -> int:
    """Return the maximum number of salt buckets for a hot key."""
    return SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotPairs | None = None,
) -> DataFrame:
    """Run a salted ``inner``, ``left`` or ``full`` join on ``keys``, with the same result as a regular join.

    The side with more rows for a hot key is salted, and the other side's rows for that key are
    replicated to every salt bucket. Pass ``hot`` if the hot keys are already known.
    """
    hot = find_hot_pairs(left, right, keys) if hot is None else hot
    if not hot or not _keys_hash_compatible(left, right, keys):
        return left.join(right, list(keys), how)
    buckets = _allocate_salt_buckets(
        left, {key: max(m, n, m * n // PAIRS_PER_ROW) for key, (m, n) in hot.items()}
    )
    null_key_buckets = {NO_KEY: buckets.pop(NO_KEY)} if NO_KEY in buckets else {}
    left_buckets = {
        key: count for key, count in buckets.items() if hot[key][0] >= hot[key][1]
    }
    right_buckets = {
        key: count for key, count in buckets.items() if key not in left_buckets
    }

    def prepare_side(
        df: DataFrame,
        to_salt: Mapping,
        to_replicate: Mapping,
        other_side: DataFrame | None,
        flag_col: str,
    ) -> DataFrame:
        salted = _replicate_for_salts(
            _salt_rows(df, keys, to_salt | null_key_buckets),
            keys,
            to_replicate,
            other_side,
        ).withColumnRenamed(_COPIED, flag_col)
        # An explicit partition count stops Spark from coalescing buckets that are small in bytes but produce many pairs.
        return salted.repartition(
            shuffle_partitions(df.sparkSession), *quote_names(keys), _SLICE
        )

    left_salted = prepare_side(
        left, left_buckets, right_buckets, None if how == "inner" else right, _LEFT_COPY
    )
    right_salted = prepare_side(
        right, right_buckets, left_buckets, left if how == "full" else None, _RIGHT_COPY
    )
    joined = left_salted.join(right_salted.hint("merge"), [*keys, _SLICE], how)
    # A replica with no match in its own bucket is not an unmatched row: its matches are in other buckets.
    should_keep = has_non_null_key([_LEFT_COPY, _RIGHT_COPY]) | ~F.coalesce(
        _LEFT_COPY, _RIGHT_COPY
    )
    return joined.filter(should_keep).drop(_SLICE, _LEFT_COPY, _RIGHT_COPY)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows that may have hot keys to a lookup table with one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` if the hot keys of
    ``rows`` are already known, or are cheaper to detect in an upstream table.
    """
    if hot is None:
        hot = {} if is_small(table) else find_hot_keys(rows, keys)
    if not hot or not _keys_hash_compatible(rows, table, keys):
        return rows.join(table, list(keys), how)
    buckets = _allocate_salt_buckets(rows, hot)
    replicated = _replicate_for_salts(
        _salt_rows(table.filter(has_non_null_key(keys)), keys, {}), keys, buckets
    ).drop(_COPIED)
    return (
        _salt_rows(rows, keys, buckets)
        .join(replicated, [*keys, _SLICE], how)
        .drop(_SLICE)
    )


def size_aware_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    fits: bool | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, but broadcast the table if it is small enough, to avoid shuffling wide rows.

    Pass ``fits`` if the table's size has already been checked.
    """
    fits = fits_broadcast(table) if fits is None else fits
    if fits:
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table.hint("merge"), keys, how, find_hot_keys(rows, keys))


def balanced_repartition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys across several partitions."""
    salted = _salt_rows(
        rows, keys, _allocate_salt_buckets(rows, find_hot_keys(rows, keys))
    )
    return salted.repartition(
        shuffle_partitions(rows.sparkSession), *quote_names(keys), _SLICE
    ).drop(_SLICE)


def balanced_sort(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but let a long run of ties span several partitions."""
    return (
        rows.withColumn(_SLICE, F.spark_partition_id())
        .orderBy(*order_by, _SLICE)
        .drop(_SLICE)
    )


def _sample_hot_keys(sides: Sequence[DataFrame], keys: Sequence[str]) -> HotPairs:
    """Find the keys whose estimated cost reaches the threshold and may exceed an eighth of an average partition's.

    At most ``max_salt_buckets`` keys can have such a share, so only that many need to be collected.
    """
    threshold = hot_key_rows(sides[0].sparkSession)
    if threshold <= 0 or any(map(is_known_empty, sides)):
        return {}
    # The second fraction samples about ten rows per side of a key whose pair count just reaches the threshold.
    fraction = min(
        1.0, max(SAMPLED_ROWS / threshold, 10 / math.sqrt(PAIRS_PER_ROW * threshold))
    )
    samples = (
        df.sample(fraction, seed=index).select(
            key_hash(keys).alias("key"), F.lit(index).alias("side")
        )
        for index, df in enumerate(sides)
    )
    estimates = [
        (F.count_if(F.col("side") == side) / fraction).alias(name)
        for side, name in enumerate("mn")
    ]
    sampled = reduce(DataFrame.union, samples)
    counts = (
        (sampled.coalesce(1) if all(map(is_small, sides)) else sampled)
        .groupBy("key")
        .agg(*estimates)
    )
    cost = F.expr(f"greatest(m, n, IF(key = {NO_KEY}, 0, m * n / {PAIRS_PER_ROW}))")
    top_keys = (
        counts.filter(cost >= threshold)
        .orderBy(cost.desc())
        .limit(max_salt_buckets(sides[0]))
    )
    return {key: (round(m), round(n)) for key, m, n in top_keys.collect()}


def _allocate_salt_buckets(rows: DataFrame, costs: Mapping[int, int]) -> dict[int, int]:
    """Return the number of salt buckets for each key, given its cost in rows."""
    threshold = max(1, hot_key_rows(rows.sparkSession))
    max_buckets = max_salt_buckets(rows)
    return {
        key: min(max_buckets, MIN_SALT_BUCKETS * cost // threshold + 1)
        for key, cost in costs.items()
    }


def _keys_hash_compatible(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether matching join keys also have equal hashes, which salting relies on."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    return all(
        left_types[key] == right_types[key] and "collate" not in left_types[key]
        for key in keys
    )


def _salt_rows(
    rows: DataFrame, keys: Sequence[str], buckets: Mapping[int, int]
) -> DataFrame:
    """Salt the keys in ``buckets`` round-robin, so that even duplicate rows are spread out. Other keys get salt 0.

    A task retried after an executor loss must send the same rows to the same partitions, so rows are
    first sorted by content unless their order is already deterministic.
    """
    if not buckets:
        return rows.withColumn(_SLICE, F.lit(0).cast("bigint"))
    ordered = with_hot_key_metric(rows, keys, buckets, _CUT)
    if not has_deterministic_order(rows):
        content_hash = F.when(
            F.isnotnull(_CUT),
            fingerprint(get_typed_columns(rows, rows.columns))["high"],
        )
        ordered = ordered.withColumn(_SLICE, content_hash).sortWithinPartitions(_SLICE)
    numbered = ordered.withColumn(
        _SLICE, F.monotonically_increasing_id() + F.spark_partition_id()
    )
    return numbered.withColumn(_SLICE, F.zeroifnull(F.col(_SLICE) % F.col(_CUT))).drop(
        _CUT
    )


def _replicate_for_salts(
    rows: DataFrame,
    keys: Sequence[str],
    buckets: Mapping[int, int],
    other_side: DataFrame | None = None,
) -> DataFrame:
    """Replicate the rows of the keys in ``buckets`` once per salt bucket, and add a column flagging the replicas.

    On the preserved side of an outer join, a hash match is not sufficient: only rows whose exact key
    exists in ``other_side`` are replicated. That check broadcasts one row per hot key.
    """
    if not buckets:
        return rows.withColumn(_COPIED, F.lit(False))
    if other_side is None:
        tagged = with_hot_key_metric(rows, keys, buckets, _COPIED)
    else:
        other_hot_keys = with_hot_key_metric(
            other_side.select(quote_names(keys)), keys, buckets, _COPIED
        ).filter(F.isnotnull(_COPIED))
        tagged = rows.join(F.broadcast(other_hot_keys.distinct()), list(keys), "left")
    salts = F.coalesce(F.sequence(F.lit(0), F.col(_COPIED) - 1), F.array(_SLICE))
    return tagged.withColumn(_SLICE, F.explode(salts)).withColumn(
        _COPIED, F.isnotnull(_COPIED)
    )
