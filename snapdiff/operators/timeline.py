"""Skew-aware window functions over each key's ordered rows, splitting hot keys across tasks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from snapdiff.functions.columns import (
    array_literal,
    column,
    search_sorted_right,
    has_non_null_key,
    pack_struct,
    quote_names,
)
from snapdiff.operators.copies import deduplicate_for_window
from snapdiff.operators.sizing import is_small, sized_repartition, required_task_count
from snapdiff.operators.skew import (
    SALT_BUCKETS_PER_PARTITION,
    find_hot_keys,
    key_hash,
    max_salt_buckets,
    with_hot_key_metric,
)
from snapdiff.sources.scratch import materialize

MAX_SPLIT_POINTS = 10_000

_SEGMENT = "__segment"


class WindowColumn(ABC):
    """A window column over ``value`` in the other rows of the same key, computable segment by segment."""

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the window expression, used both for a segment's rows and for a key's segment summaries."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return an aggregate that summarizes all rows of a segment."""

    def merged(self, own_segment: Column, other_segments: Column) -> Column:
        """Combine the partial results from the row's own segment and from the other segments."""
        return F.coalesce(own_segment, other_segments)


class LastNonNullBefore(WindowColumn):
    """The last non-null value in the key's preceding rows."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.last(value, ignorenulls=True).over(
            preceding_rows_window(partition_by, order_by)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))


class NextValue(WindowColumn):
    """The value in the key's next row, or null for its last row. The input value must never be null."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.lead(value).over(Window.partitionBy(*partition_by).orderBy(*order_by))

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)


class SumBefore(WindowColumn):
    """The sum of the values in the key's preceding rows, or null for its first row."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.sum(value).over(preceding_rows_window(partition_by, order_by))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def merged(self, own_segment: Column, other_segments: Column) -> Column:
        return F.coalesce(own_segment + other_segments, own_segment, other_segments)


class MinAfter(WindowColumn):
    """The minimum value in the key's following rows, or null for its last row."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        return F.min(value).over(
            preceding_rows_window(partition_by, [F.desc(name) for name in order_by])
        )

    def summary(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def merged(self, own_segment: Column, other_segments: Column) -> Column:
        return F.least(own_segment, other_segments)


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all rows of the partition that precede the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class Timeline:
    """Rows with a non-null key, ordered within each key and deduplicated on the key and order columns.

    A regular key is a single window partition. Hot keys are split into segments at sampled split points. Each
    segment is its own window partition, and cross-segment values are computed from one summary row per segment.
    There are at most ``MAX_SPLIT_POINTS`` such rows plus one per hot key, so they are broadcast. Hot rows are
    materialized separately, so that the summaries never rescan the source. Keys and segments are distributed
    over as many tasks as their row count requires, so per-task memory does not grow with the table.

    ``carry`` lists the columns to keep besides the key and order columns; by default all are kept.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        carry: Sequence[str] | None = None,
    ):
        rows = rows.filter(has_non_null_key(keys))
        if carry is not None:
            rows = rows.select(quote_names([*keys, *order_by, *carry]))
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = [*keys, _SEGMENT]
        hot_keys = find_hot_keys(rows, keys)
        tagged = with_hot_key_metric(rows, keys, hot_keys, _SEGMENT)
        regular_rows = tagged.filter(F.isnull(_SEGMENT)).drop(_SEGMENT)
        if not is_small(rows):
            regular_rows = sized_repartition(regular_rows, keys, regular_rows.count())
        self._ordinary = deduplicate_for_window(
            regular_rows, keys, order_by, flooded=False
        )
        self._hot_count = sum(hot_keys.values())
        self._hot = (
            self._segmented(tagged.filter(F.isnotnull(_SEGMENT)), self._hot_count)
            if hot_keys
            else None
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including any added columns."""
        return (
            self._ordinary
            if self._hot is None
            else self._ordinary.unionByName(self._hot.drop(_SEGMENT))
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Return a new timeline after applying a row-wise step that filters rows or adds columns."""
        return self._with_parts(step, step)

    def with_columns(self, **columns: WindowColumn) -> Timeline:
        """Return a new timeline with the given window columns added."""

        def apply_windows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
            window_args = quote_names(partition_by), quote_names(self._order)
            return df.withColumns(
                {
                    name: window_col.over(window_col.value, *window_args)
                    for name, window_col in columns.items()
                }
            )

        def apply_segmented_windows(df: DataFrame) -> DataFrame:
            materialized = materialize(df)
            cross_segment = F.broadcast(self._across_cuts(materialized, columns))
            merged = {
                name: window_col.merged(F.col(name), column("__others", name))
                for name, window_col in columns.items()
            }
            partitioned = sized_repartition(materialized, self._group, self._hot_count)
            return (
                apply_windows(partitioned, self._group)
                .join(cross_segment, self._group, "left")
                .withColumns(merged)
                .drop("__others")
            )

        return self._with_parts(
            lambda df: apply_windows(df, self._keys), apply_segmented_windows
        )

    def _with_parts(
        self, transform_regular: Callable, transform_hot: Callable
    ) -> Timeline:
        result = copy(self)
        result._ordinary = transform_regular(self._ordinary)
        result._hot = None if self._hot is None else transform_hot(self._hot)
        return result

    def _across_cuts(
        self, rows: DataFrame, columns: dict[str, WindowColumn]
    ) -> DataFrame:
        """For each segment of a hot key, compute each column's partial result over the other segments."""
        summaries = [
            window_col.summary(pack_struct(self._order)).alias(name)
            for name, window_col in columns.items()
        ]
        segments = rows.groupBy(quote_names(self._group)).agg(*summaries)
        keys = quote_names(self._keys)
        cross_segment = [
            window_col.over(F.col(name), keys, [_SEGMENT]).alias(name)
            for name, window_col in columns.items()
        ]
        return segments.select(
            *quote_names(self._group), F.struct(cross_segment).alias("__others")
        )

    def _segmented(self, rows: DataFrame, count: int) -> DataFrame:
        """Deduplicate about ``count`` hot rows and assign segment ids that are non-decreasing in each key's order.

        The split points are a random sample of the rows, so a key gets segments in proportion to its size,
        however its rows cluster in time. A row that is sampled twice has enough duplicates to fill a segment.
        """
        sort_keys = rows.select(
            key_hash(self._keys).alias("__key"), *quote_names(self._order)
        )
        num_segments = max(
            max_salt_buckets(rows),
            SALT_BUCKETS_PER_PARTITION * required_task_count(rows, count),
        )
        fraction = min(1.0, min(num_segments, MAX_SPLIT_POINTS / 2) / count)
        string_cols = [
            F.col(name).cast("string") for name in quote_names(sort_keys.columns)
        ]
        split_points = (
            sort_keys.sample(fraction, seed=0)
            .select(string_cols)
            .orderBy(F.rand(0))
            .limit(MAX_SPLIT_POINTS)
            .collect()
        )

        string_schema = (
            "struct<"
            + ", ".join(f"{name}: string" for name in quote_names(sort_keys.columns))
            + ">"
        )
        split_literals = array_literal(
            (dict(zip(sort_keys.columns, point)) for point in split_points),
            string_schema,
        )
        sorted_splits = F.sort_array(
            split_literals.cast(ArrayType(sort_keys.schema.toNullable()))
        )
        sort_key = F.struct(
            key_hash(self._keys).alias("__key"), *quote_names(self._order)
        )
        segmented = rows.withColumn(
            _SEGMENT, search_sorted_right(sorted_splits, len(split_points), sort_key)
        )
        has_many_duplicates = len(set(split_points)) < len(split_points)
        partitioned = (
            segmented
            if has_many_duplicates
            else sized_repartition(segmented, self._group, count)
        )
        return deduplicate_for_window(
            partitioned, self._group, self._order, has_many_duplicates
        )
