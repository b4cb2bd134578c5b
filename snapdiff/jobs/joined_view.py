"""A materialized join of two tables, refreshed incrementally from changes on either side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import columns_except, pack_struct, quote_names
from snapdiff.operators.skew import balanced_join, size_aware_lookup_join
from snapdiff.operators.tally import key_tally, row_diff
from snapdiff.operators.validation import check_keys
from snapdiff.sources.scratch import materialize
from snapdiff.sources.versioned import VersionedTable

# Partition column that marks the rows recomputed by the latest run.
_REFRESHED = "__refreshed"


def find_changed_keys(
    table_pairs: Iterable[tuple[DataFrame, DataFrame]], keys: Sequence[str]
) -> DataFrame:
    """Return the keys, including nulls, whose rows or duplicate counts differ in any (prev, curr) pair."""
    changed_key_dfs = (
        key_tally(prev, curr, keys).filter("bags_differ").select(quote_names(keys))
        for prev, curr in table_pairs
    )
    return reduce(DataFrame.union, changed_key_dfs)


class JoinedView:
    """A materialized left join on ``keys``, with a boolean column, named by ``matched``, that flags matched rows.

    Duplicate join keys fan out, and a key that contains null matches nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        matched: str = "matched",
    ):
        self.table = VersionedTable(spark, path, [_REFRESHED])
        self._keys = list(keys)
        self._matched = matched

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the view, or the latest by default."""
        return self.table.read(version).drop(_REFRESHED)

    def build(self, left: DataFrame, right: DataFrame) -> None:
        """Build the view from the full contents of both tables."""
        self.table.overwrite(self._joined(left, right), run_id=None)

    def refresh(
        self, changed_keys: DataFrame, left: DataFrame, right: DataFrame, run_id: str
    ) -> DataFrame:
        """Recompute the join for the keys from :func:`find_changed_keys`, and keep all other rows unchanged.

        Returns the distinct view rows whose occurrence count changed, with ``prev_count`` and ``curr_count``.
        Retrying the latest ``run_id`` writes nothing and returns the same report. Reapplying the same
        changes under a new id leaves the view unchanged and returns an empty report.
        """
        # Pack the keys into a struct for a null-safe lookup.
        key_struct = pack_struct(self._keys).alias("__key")
        refresh_keys = materialize(changed_keys.select(key_struct).distinct())

        def filter_by_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return size_aware_lookup_join(
                df.select("*", key_struct), refresh_keys, ["__key"], how
            ).select(quote_names(df.columns))

        if self.table.notes.get("run_id") != run_id:
            unchanged_df = filter_by_keys(self.read(), "left_anti").withColumn(
                _REFRESHED, F.lit(False)
            )
            self.table.overwrite(
                unchanged_df.unionByName(
                    self._joined(filter_by_keys(left), filter_by_keys(right))
                ),
                run_id=run_id,
            )
        prev_df = filter_by_keys(self.read(self.table.latest().number - 1))
        return row_diff(prev_df, self.table.read(partitions=[True]).drop(_REFRESHED))

    def _joined(self, left: DataFrame, right: DataFrame) -> DataFrame:
        check_keys(self._keys, left=left, right=right)
        output_columns = [
            *left.columns,
            *columns_except(right, self._keys),
            self._matched,
        ]
        if duplicate_columns := sorted(
            {name for name in output_columns if output_columns.count(name) > 1}
        ):
            raise ValueError(
                f"rename the columns that the view would have twice: {duplicate_columns}"
            )
        joined_df = balanced_join(
            left, right.withColumn(self._matched, F.lit(True)), self._keys, "left"
        )
        flagged_df = joined_df.withColumn(
            self._matched, F.isnotnull(*quote_names([self._matched]))
        )
        return flagged_df.select(
            *quote_names(output_columns), F.lit(True).alias(_REFRESHED)
        )
