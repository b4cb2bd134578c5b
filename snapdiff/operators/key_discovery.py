"""Discover which columns could serve as the business key of a comparison.

Each row yields one value per column pair, and most of these are unique, so map-side aggregation saves little.
Instead, each row is shuffled to the partition of each of its *rare* values. This co-locates all rows with that
value, so the pairs can be generated and counted locally. The remaining pairs contain a null or two hot values.
Their cardinality is low, so they are pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from snapdiff.functions.columns import (
    TypedColumn,
    array_literal,
    columns_except,
    get_typed_columns,
)
from snapdiff.functions.digest import fingerprint
from snapdiff.functions.numbers import FLOAT_TYPES
from snapdiff.operators.alignment import coerce_to_common_type
from snapdiff.operators.sizing import sized_repartition, required_task_count
from snapdiff.operators.skew import NO_KEY, find_hot_keys, key_hash
from snapdiff.sources.inline import inline_table

# Strings longer than this take more space than their fingerprint cast to a string.
LONG_TEXT_BYTES = 48
# Rare values are shuffled by bucket ID, which is smaller than their hash. Using many buckets balances the tasks.
BUCKETS_PER_TASK = 64

_HASH_HALVES = ("high", "low")
_SIDES = ("old", "new")
_SHORT_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def rank_candidate_keys(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Rank every column and column pair shared by two snapshots as a candidate key.

    - ``key_columns``: the candidate's columns, comma-separated in the column order of ``curr``.
    - ``null_rows``: the number of rows in either table with a null in any of those columns.
    - ``ambiguous_rows``: the number of remaining rows whose key value is not unique within their table.
    - ``matched_keys``: the number of key values that occur exactly once in each table.
    - ``key_rank``: 1-based rank by most matched keys, then fewest columns, then name.

    Duplicate rows count once. As in a join, 0.0 equals -0.0 and NaN equals NaN. Every row is counted using the
    128-bit fingerprints of its values, and each table is scanned once. The counts are computed eagerly, with
    the distinct rows persisted to executor disk during the call. Cost is quadratic in the number of
    columns, so narrow a wide table to its plausible key columns first.
    """
    shared_cols = [name for name in curr.columns if name in prev.columns]
    if not shared_cols:
        raise ValueError("the tables have no column in common")
    pairs = list(combinations_with_replacement(range(len(shared_cols)), 2))
    old, new = zip(
        *map(
            coerce_to_common_type,
            get_typed_columns(prev, shared_cols),
            get_typed_columns(curr, shared_cols),
        )
    )
    combined = _to_compact_cells(prev, old, "old").union(
        _to_compact_cells(curr, new, "new")
    )
    # A row present in both tables is deduplicated to a single row that counts toward both sides.
    deduplicated = combined.groupBy(columns_except(combined, _SIDES)).agg(
        *(F.max(side).alias(side) for side in _SIDES)
    )
    persisted = deduplicated.drop("whole_row").persist(StorageLevel.DISK_ONLY)
    try:
        stats = _compute_candidate_stats(persisted, pairs)
        collected_stats = inline_table(curr.sparkSession, stats.collect(), stats.schema)
    finally:
        persisted.unpersist()

    candidate_rows = [
        (*pair, ",".join(shared_cols[i] for i in sorted(set(pair)))) for pair in pairs
    ]
    candidates = inline_table(
        curr.sparkSession, candidate_rows, "one int, other int, key_columns string"
    )
    rank_window = Window.orderBy(
        F.desc("matched_keys"), F.expr("one != other"), "key_columns"
    )
    candidate_stats = candidates.join(collected_stats, ["one", "other"], "left").fillna(
        0
    )
    return candidate_stats.withColumn(
        "key_rank", F.row_number().over(rank_window)
    ).drop("one", "other")


def _to_compact_cells(
    df: DataFrame, values: Sequence[TypedColumn], side: str
) -> DataFrame:
    """Project each row to one compact cell per value, a 0/1 indicator per side, and a row fingerprint."""
    cells = [
        _compact_value(_normalize_signed_zero(value)).alias(f"cell_{i}")
        for i, value in enumerate(values)
    ]
    side_indicators = [F.lit(int(name == side)).alias(name) for name in _SIDES]
    row_fingerprint = fingerprint(
        map(_normalize_signed_zero, get_typed_columns(df, df.columns))
    )
    return df.select(*cells, *side_indicators, row_fingerprint.alias("whole_row"))


def _compact_value(value: TypedColumn) -> Column:
    """Replace a value with its fingerprint. Short values are left as is, since fingerprints do not compress."""
    if isinstance(value.type, _SHORT_TYPES):
        return value.column
    if value.type == StringType():
        is_long = F.octet_length(value.column) > LONG_TEXT_BYTES
        return F.when(is_long, fingerprint([value]).cast("string")).otherwise(
            value.column
        )
    return F.when(value.column.isNotNull(), fingerprint([value]))


def _normalize_signed_zero(value: TypedColumn) -> TypedColumn:
    if not isinstance(value.type, FLOAT_TYPES):
        return value
    return TypedColumn(
        F.when(value.column == 0, F.abs(value.column)).otherwise(value.column),
        value.type,
    )


def _compute_candidate_stats(
    df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count null rows, ambiguous rows and matched keys for each pair of column indices."""
    cells = columns_except(df, _SIDES)
    entry_count = df.count() * len(pairs)
    hashed = _with_hashes_and_priorities(df, cells)
    value_counts = _count_rare_pairs(hashed, cells, entry_count).unionByName(
        _count_common_pairs(hashed, cells, pairs)
    )
    return value_counts.groupBy("one", "other").agg(
        F.expr("sum(old + new) FILTER (WHERE high IS NULL) AS null_rows"),
        F.expr(
            "sum(IF(old > 1, old, 0) + IF(new > 1, new, 0)) FILTER (WHERE high IS NOT NULL) AS ambiguous_rows"
        ),
        F.expr("count_if(high IS NOT NULL AND old = 1 AND new = 1) AS matched_keys"),
    )


def _with_hashes_and_priorities(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Add per-cell ``hashes`` and priorities (``claims``). A pair is partitioned by its higher-priority value.

    Only rare values have a priority above 0. Longer values rank higher, so they are shuffled least often.
    Priority depends only on the value and its column, so all rows with the same pair go to the same partition.
    """
    tags = {f"tag_{i}": F.xxhash64(F.lit(i), cell) for i, cell in enumerate(cells)}
    tagged = df.withColumns(tags)
    hot_keys = find_hot_keys(
        tagged.select(F.explode(F.array(*tags)).alias("tag")), ["tag"]
    )
    # A SQL string reaches the JVM in one call, whereas Column.isin makes several calls per element.
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys or [NO_KEY])

    def get_priority(index: int, tag: str) -> Column:
        rank = (
            F.octet_length(F.col(cells[index]).cast("string")) * len(cells) + index + 1
        )
        return F.when(F.expr(f"{tag} IN ({hot_keys_sql})"), 0).otherwise(rank)

    hashed = tagged.withColumns({tag: key_hash([tag]) for tag in tags})
    priorities = F.array(*(get_priority(i, tag) for i, tag in enumerate(tags)))
    return hashed.select(
        *df.columns, F.array(*tags).alias("hashes"), priorities.alias("claims")
    )


def _count_rare_pairs(
    df: DataFrame, cells: Sequence[str], entry_count: int
) -> DataFrame:
    """Count rows per non-null pair containing a rare value. Partitions are sized by the pairs they will generate."""
    cell_index = F.explode(array_literal(range(len(cells)), "int"))
    rare_rows = df.withColumn("owner", cell_index).filter("claims[owner] > 0")
    bucket = F.pmod(
        F.expr("hashes[owner]"),
        F.lit(BUCKETS_PER_TASK * max(1, required_task_count(df, entry_count))),
    )
    masked_cells = [
        F.expr(f"IF(claims[{i}] <= claims[owner], {cell}, NULL) AS {cell}")
        for i, cell in enumerate(cells)
    ]
    partitioned = sized_repartition(
        rare_rows.select(bucket.alias("lot"), "owner", *_SIDES, *masked_cells),
        ["lot"],
        entry_count,
    )
    entries = (
        _hash_cells(partitioned, cells)
        .withColumn("partner", cell_index)
        .filter("high[partner] IS NOT NULL")
        .withColumns(
            {
                "one": F.least("owner", "partner"),
                "other": F.greatest("owner", "partner"),
            }
        )
    )
    return _count_pair_values(entries, "lot")


def _count_common_pairs(
    df: DataFrame, cells: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count rows per pair that contains a null or only hot values."""
    index_pairs = array_literal(
        ({"one": i, "other": j} for i, j in pairs), "struct<one: int, other: int>"
    )
    entries = _hash_cells(df, cells).select("*", F.inline(index_pairs))
    return _count_pair_values(
        entries.filter(
            "claims[one] + claims[other] = 0 OR high[one] IS NULL OR high[other] IS NULL"
        )
    )


def _hash_cells(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Replace the cells with two arrays holding the high and low halves of their fingerprints. Nulls stay null."""

    def get_hash_half(value: TypedColumn, half: str) -> Column:
        return F.when(value.column.isNotNull(), fingerprint([value])[half])

    arrays = {
        half: F.array(
            *(get_hash_half(value, half) for value in get_typed_columns(df, cells))
        )
        for half in _HASH_HALVES
    }
    return df.withColumns(arrays).drop(*cells)


def _count_pair_values(entries: DataFrame, *partition_cols: str) -> DataFrame:
    """Count rows per side for each pair value. Input already partitioned by ``partition_cols`` is not reshuffled."""
    both_non_null = F.expr("high[one] IS NOT NULL AND high[other] IS NOT NULL")
    pair_hash = {
        half: F.when(both_non_null, F.expr(f"xxhash64({half}[one], {half}[other])"))
        for half in _HASH_HALVES
    }
    grouped = entries.withColumns(pair_hash).groupBy(
        *partition_cols, "one", "other", *_HASH_HALVES
    )
    return grouped.agg(*(F.sum(side).alias(side) for side in _SIDES)).drop(
        *partition_cols
    )
