"""A materialized aggregate, refreshed incrementally from row changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import column, pack_struct, quote_names
from snapdiff.labels import change_flag
from snapdiff.operators.sizing import prefilter_by_keys
from snapdiff.sources.scratch import materialize_and_count
from snapdiff.sources.versioned import VersionedTable


class MaterializedSummary:
    """Stores each group's ``row_count``, and the ``amount_count``, ``amount_sum`` and ``amount_max`` of one column."""

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str], amount: str):
        self.table = VersionedTable(spark, path)
        self._by = list(by)
        self._amount = column(amount)

    def build(self, snapshot: DataFrame) -> None:
        """Aggregate a full snapshot and store the result."""
        summary_df = snapshot.groupBy(quote_names(self._by)).agg(
            F.count("*").alias("row_count"),
            F.count(self._amount).alias("amount_count"),
            F.sum(self._amount).alias("amount_sum"),
            F.max(self._amount).alias("amount_max"),
        )
        self.table.overwrite(summary_df, run_id=None)

    def refresh(self, changes: DataFrame, curr: DataFrame, run_id: str) -> DataFrame:
        """Apply the output of :func:`row_diff`, and return every old or new group with its metrics and change flag.

        Counts and sums are updated from the changes alone. ``curr`` is read only for groups in which a
        row holding the maximum was removed. Retrying the latest ``run_id`` does not reapply the changes.
        """
        if self.table.notes.get("run_id") != run_id:
            self.table.overwrite(self._updated(changes, curr), run_id=run_id)
        group_columns = quote_names(self._by)
        metrics = F.struct("row_count", "amount_sum", "amount_max")
        old_df = self.table.read(self.table.latest().number - 1).select(
            *group_columns, metrics.alias("__old")
        )
        new_df = self.table.read().select(*group_columns, metrics.alias("__new"))
        old_metrics = F.max("__old")
        new_metrics = F.max("__new")
        groups = old_df.unionByName(new_df, allowMissingColumns=True).groupBy(
            group_columns
        )
        return groups.agg(
            F.zeroifnull(new_metrics["row_count"]).alias("row_count"),
            new_metrics["amount_sum"].alias("amount_sum"),
            new_metrics["amount_max"].alias("amount_max"),
            change_flag(
                old_metrics.isNotNull(),
                new_metrics.isNotNull(),
                old_metrics == new_metrics,
            ),
        )

    def _updated(self, changes: DataFrame, curr: DataFrame) -> DataFrame:
        amount = self._amount
        count_delta = F.col("curr_count") - F.col("prev_count")
        stored_df = self.table.read()
        deltas_df = changes.select(
            *quote_names(self._by),
            count_delta.alias("row_count"),
            F.when(amount.isNull(), 0).otherwise(count_delta).alias("amount_count"),
            (count_delta * amount).alias("amount_sum"),
            F.when(count_delta > 0, amount).alias("amount_max"),
            F.when(count_delta < 0, amount).alias("__removed"),
        )
        groups = stored_df.unionByName(deltas_df, allowMissingColumns=True).groupBy(
            quote_names(self._by)
        )
        merged_df = groups.agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount_count").alias("amount_count"),
            F.when(F.sum("amount_count") > 0, F.sum("amount_sum")).alias("amount_sum"),
            F.max("amount_max").alias("amount_max"),
            (F.max("__removed") == F.max("amount_max")).alias("__lost_max"),
        )
        summary_df, stale_max_count = materialize_and_count(
            merged_df.filter("row_count > 0"), F.col("__lost_max")
        )
        return (
            self._with_maximum_restored(summary_df, curr)
            if stale_max_count
            else summary_df
        ).select(quote_names(stored_df.columns))

    def _with_maximum_restored(
        self, summary_df: DataFrame, curr: DataFrame
    ) -> DataFrame:
        # Pack the grouping columns into a struct for a null-safe join.
        group_key = pack_struct(self._by).alias("__group")
        is_max_stale = F.col("__lost_max")
        summary_df = summary_df.select("*", group_key)
        affected_df = prefilter_by_keys(
            curr.select(group_key, self._amount),
            summary_df.filter(is_max_stale),
            ["__group"],
        )
        max_df = affected_df.groupBy("__group").agg(F.max(self._amount).alias("__max"))
        updated_max = F.when(is_max_stale, F.col("__max")).otherwise(
            F.col("amount_max")
        )
        return summary_df.join(max_df, "__group", "left").withColumn(
            "amount_max", updated_max
        )
