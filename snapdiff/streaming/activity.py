"""Streaming event-time aggregations with bounded lateness."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote_names
from snapdiff.operators.bursts import to_single_record_bursts, merge_bursts
from snapdiff.operators.feed import days_late
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.base import (
    DeduplicatedRecordStream,
    append_with_compaction,
    is_new,
)

# Built from calendar fields because truncation depends on the session time zone and its DST transitions.
_HOUR_START_EXPR = "make_timestamp_ntz(year(changed_at), month(changed_at), day(changed_at), hour(changed_at), 0, 0)"


class BoundedLatenessStream(DeduplicatedRecordStream):
    """Route records arriving more than ``max_days_late`` days after their event time to ``output_dir/set_aside``."""

    def __init__(self, spark: SparkSession, output_dir: str, max_days_late: int):
        super().__init__(spark, output_dir)
        self.set_aside = VersionedTable(spark, f"{output_dir}/set_aside")
        self._max_days_late = max_days_late

    @abstractmethod
    def take_timely(self, records: DataFrame, batch_id: int) -> None:
        """Process the records from :meth:`take` that are within the allowed lateness."""

    def take(self, records: DataFrame, batch_id: int) -> None:
        is_too_late = days_late() > self._max_days_late
        if is_new(self.set_aside, batch_id):
            self.set_aside.append(records.filter(is_too_late), batch_id=batch_id)
        self.take_timely(records.filter(~is_too_late), batch_id)


class HourlyVolumeAggregator(BoundedLatenessStream):
    """Count records, ``deletions`` and ``late`` records per clock hour and group.

    Counts are additive, so each micro-batch appends partial counts and the latest hours are visible
    immediately. Fragmented date partitions are compacted by re-aggregating their counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        by: Sequence[str],
        max_days_late: int,
    ):
        super().__init__(spark, output_dir, max_days_late)
        self._counts = VersionedTable(spark, f"{output_dir}/counts", ["save_date"])
        self._by = quote_names(by)

    def take_timely(self, records: DataFrame, batch_id: int) -> None:
        if is_new(self._counts, batch_id):
            time_cols = F.to_date("changed_at").alias("save_date"), F.expr(
                _HOUR_START_EXPR
            ).alias("hour_start")
            counts_df = records.groupBy(*time_cols, *self._by).agg(
                F.count("*").alias("record_count"),
                F.count_if("is_deleted").alias("deletions"),
                F.count_if(days_late() > 0).alias("late"),
            )
            append_with_compaction(
                self._counts, counts_df, self._summed, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self._summed(self._counts.read()).drop("save_date")

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("record_count", "deletions", "late")
        ]
        return counts_df.groupBy("save_date", "hour_start", *self._by).agg(*sum_exprs)


class EditBurstSessionizer(BoundedLatenessStream):
    """Sessionize each key's records into bursts in which consecutive records are at most ``gap`` apart.

    Bursts are partitioned by end date. A micro-batch reads and rewrites only the partitions its records
    can affect, which the allowed lateness limits to the last few days.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str],
        gap: timedelta,
        max_days_late: int,
    ):
        super().__init__(spark, output_dir, max_days_late)
        self.bursts = VersionedTable(spark, f"{output_dir}/bursts", ["last_day"])
        self._keys = keys
        self._gap = gap

    def take_timely(self, records: DataFrame, batch_id: int) -> None:
        if not is_new(self.bursts, batch_id):
            return
        cutoff_date = records.agg(
            F.to_date(F.min("changed_at") - F.lit(self._gap))
        ).first()[0]
        dates = [
            day
            for day in self.bursts.partitions()
            if cutoff_date and day >= str(cutoff_date)
        ]
        incoming_df = to_single_record_bursts(records, self._keys)
        existing_df = self.bursts.read(
            partitions=dates, if_missing=incoming_df.schema
        ).drop("last_day")
        merged_df = merge_bursts(
            incoming_df.unionByName(existing_df), self._keys, self._gap
        )
        self.bursts.replace_partitions(
            merged_df.withColumn("last_day", F.to_date("last_at")),
            dates,
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("last_day")
