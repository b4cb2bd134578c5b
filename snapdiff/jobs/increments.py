"""Scheduled jobs that apply or roll back daily increments from a change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote_names
from snapdiff.labels import COUNT_NAMES, STALE, flag_counts, has_flag, load_time_column
from snapdiff.operators.arrivals import label_daily_changes
from snapdiff.operators.feed import batch_dates, in_batches
from snapdiff.operators.merging import apply_changes
from snapdiff.operators.rollback import rollback_corrections
from snapdiff.operators.sizing import prefilter_by_keys
from snapdiff.sources.inline import inline_table
from snapdiff.sources.replica import Replica
from snapdiff.sources.versioned import VersionedTable


class DailyIncrementLoader:
    """Maintains the current state in ``path/state`` and each day's flagged records in ``path/audit``.

    A day's audit is written first; the state, the last completed date and the day's metrics are then
    committed atomically. If a run fails in between, the retry reprocesses that day and overwrites its
    audit. The state is initialized from the snapshot passed to ``state.seed``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.state = Replica(spark, f"{path}/state", keys)
        self.audit = VersionedTable(spark, f"{path}/audit", ["batch_date"])
        self._spark = spark

    def run(self, feed: DataFrame, days_per_step: int = 31) -> DataFrame:
        """Apply the pending daily batches and return :meth:`log`.

        A backlog is processed ``days_per_step`` days at a time, with one pass over the state per step.
        """
        last_batch_date = self._progress.get("last_batch_date")
        pending_dates = batch_dates(
            feed.filter(F.col("batch_date") > last_batch_date)
            if last_batch_date
            else feed
        )
        for start in range(0, len(pending_dates), days_per_step):
            self._apply(feed, pending_dates[start : start + days_per_step])
        return self.log()

    def log(self) -> DataFrame:
        """Return one row per completed day, with key counts per change flag and the state's resulting row count."""
        counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_NAMES.values())
        log_rows = [
            (date.fromisoformat(day), *metrics)
            for day, *metrics in self._progress.get("log", [])
        ]
        return inline_table(
            self._spark, log_rows, f"batch_date date, {counts_ddl}, rows_after bigint"
        )

    @property
    def _progress(self) -> dict:
        return self.state.records.table.notes

    def _apply(self, feed: DataFrame, dates: Sequence[date]) -> None:
        keys = self.state.keys
        base = self.state.base.read()
        incoming_df = self.state.conformed(feed.filter(in_batches(dates)))
        existing_df = prefilter_by_keys(
            self.state.records.candidates(incoming_df), incoming_df, keys
        )
        audit_df = label_daily_changes(
            incoming_df, existing_df, prefilter_by_keys(base, incoming_df, keys), keys
        )
        self.audit.replace_partitions(audit_df.select("*", load_time_column()), dates)

        stored_audit_df = self.audit.read(partitions=dates)
        log = self._progress.get("log", [])
        row_count = log[-1][-1] if log else base.count()
        metrics_df = stored_audit_df.groupBy("batch_date").agg(
            *flag_counts(*COUNT_NAMES), F.sum("row_change")
        )
        for batch_date, *counts, row_change in sorted(metrics_df.collect()):
            row_count += row_change
            log.append([str(batch_date), *counts, row_count])
        non_stale_df = stored_audit_df.filter(~has_flag(STALE)).select(
            quote_names(incoming_df.columns)
        )
        self.state.records.merge(non_stale_df, last_batch_date=str(dates[-1]), log=log)


def roll_back_batch(
    table: VersionedTable,
    corrections_table: VersionedTable,
    base: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    bad_batch: date | None,
) -> DataFrame:
    """Roll back one batch from a table that holds ``base`` with ``feed`` applied.

    Writes corrections with the values to restore, applies them, and returns the stored corrections.
    They contain each key's final rows, so the job is idempotent.
    """
    corrections_table.overwrite(rollback_corrections(base, feed, keys, bad_batch))
    corrections_df = corrections_table.read()
    table.overwrite(apply_changes(table.read(), corrections_df, keys))
    return corrections_df
