"""Streaming jobs that label incoming records by change type or apply them to a replica."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import has_non_null_key, quote_names
from snapdiff.functions.digest import DIGEST_COLUMN, unique_fingerprint_or_null
from snapdiff.labels import FLAG, change_flag, load_time_column
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.arrivals import label_records
from snapdiff.operators.feed import (
    ENVELOPE_COLUMNS,
    fingerprinted,
    is_upsert,
    latest_records,
    payload,
)
from snapdiff.operators.sizing import fits_broadcast, prefilter_by_keys
from snapdiff.operators.skew import size_aware_lookup_join
from snapdiff.operators.validation import check_comparison
from snapdiff.sources.replica import LatestRecordStore, Replica
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.base import DeduplicatedRecordStream, StreamJob, cached, is_new


class SnapshotLabeller(DeduplicatedRecordStream):
    """Label each record against a static snapshot and append it to ``output_dir/audit``, partitioned by change type.

    An upsert is unchanged if it matches any snapshot row for its key; a delete is unchanged if the key
    is absent from the snapshot. The snapshot is reduced once to one stored fingerprint per key. The few
    keys with conflicting rows have their variants in a second table. Both tables are static, so their
    broadcast eligibility is checked once, before the first micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str],
        snapshot: DataFrame,
    ):
        super().__init__(spark, output_dir)
        self.audit = VersionedTable(spark, f"{output_dir}/audit", [FLAG])
        self._digests = VersionedTable(spark, f"{output_dir}/digests")
        self._variants = VersionedTable(spark, f"{output_dir}/variants")
        self._keys = list(keys)
        self._snapshot = snapshot
        self._digests_fit: bool | None = None
        self._variants_fit: bool | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        check_comparison(self._snapshot, payload(stream), self._keys)
        if not self._digests.exists():
            hashed_df = fingerprinted(
                conform_to_schema(self._snapshot, payload(stream).schema), self._keys
            )
            hashed_df = hashed_df.filter(has_non_null_key(self._keys)).select(
                *quote_names(self._keys), DIGEST_COLUMN
            )
            unique_digest = unique_fingerprint_or_null(F.col(DIGEST_COLUMN)).alias(
                "__sole"
            )
            with cached(hashed_df), cached(
                hashed_df.groupBy(quote_names(self._keys)).agg(unique_digest)
            ) as digests_df:
                ambiguous_df = digests_df.filter("__sole IS NULL")
                self._digests_fit = fits_broadcast(_with_known_flag(digests_df))
                # If the full table can be broadcast, so can a subset. Otherwise the subset needs its own size check.
                variants_df = size_aware_lookup_join(
                    hashed_df,
                    ambiguous_df,
                    self._keys,
                    "left_semi",
                    fits=self._digests_fit or None,
                )
                self._variants.overwrite(variants_df.distinct())
                self._digests.overwrite(digests_df)
        if self._digests_fit is None:
            self._digests_fit = fits_broadcast(_with_known_flag(self._digests.read()))
        if self._variants_fit is None:
            self._variants_fit = fits_broadcast(_with_equal_flag(self._variants.read()))
        return stream

    def take(self, records: DataFrame, batch_id: int) -> None:
        if not is_new(self.audit, batch_id):
            return
        all_digests_df = self._digests.read()
        digests_df = prefilter_by_keys(all_digests_df, records, self._keys)
        if self._digests_fit or digests_df is all_digests_df:
            self._label(records, digests_df, self._digests_fit, batch_id)
            return
        # The subset may be broadcastable even if the full table is not. Cache it so the size check adds no scan.
        with cached(digests_df):
            self._label(records, digests_df, None, batch_id)

    def _label(
        self,
        records: DataFrame,
        digests_df: DataFrame,
        can_broadcast: bool | None,
        batch_id: int,
    ) -> None:
        probe_df = fingerprinted(records, self._keys)
        variant_keys = [*self._keys, DIGEST_COLUMN]
        joined_df = size_aware_lookup_join(
            probe_df, _with_known_flag(digests_df), self._keys, fits=can_broadcast
        )
        joined_df = size_aware_lookup_join(
            joined_df,
            _with_equal_flag(self._variants.read()),
            variant_keys,
            fits=self._variants_fit,
        )
        is_equal = F.coalesce(F.col("__sole") == F.col(DIGEST_COLUMN), "__equal")
        flag = change_flag(F.isnotnull("__known"), is_upsert(), is_equal)
        self.audit.append(
            joined_df.select(*quote_names(records.columns), flag, load_time_column()),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.audit.read()


class RunningLabeller(DeduplicatedRecordStream):
    """Label each record against its key's latest known version, appending to ``output_dir/audit`` by batch date.

    A record's label depends on all records with the same or an earlier batch date. When records arrive
    for a date already in the audit table, that date and all later ones are relabelled, so the result is
    independent of micro-batch boundaries and arrival order.

    ``output_dir/known`` holds the latest record per key across all dates before the most recent one. It is
    a table rather than per-key streaming state, which would send all records of a hot key through one task.
    """

    def __init__(self, spark: SparkSession, output_dir: str, keys: Sequence[str]):
        super().__init__(spark, output_dir)
        self.audit = VersionedTable(spark, f"{output_dir}/audit", ["batch_date"])
        self._known = LatestRecordStore(spark, f"{output_dir}/known", keys)
        self._keys = keys

    def take(self, records: DataFrame, batch_id: int) -> None:
        min_date = str(records.agg(F.min("batch_date")).first()[0] or date.max)
        state_date = self._known.table.notes.get("through", "")
        audit_dates = self.audit.partitions()
        if is_new(self.audit, batch_id):
            relabel_dates = [day for day in audit_dates if day >= min_date]
            unlabelled_df = self._stored(relabel_dates, like=records).unionByName(
                records
            )
            # The state table cannot be used if it covers any of the dates being relabelled.
            valid_state_date = state_date if state_date < min_date else ""
            history_df = self._versions(
                self._stored(
                    [day for day in audit_dates if valid_state_date < day < min_date],
                    like=records,
                )
            )
            if valid_state_date:
                history_df = history_df.unionByName(self._known.candidates(history_df))
            with cached(
                latest_records(
                    prefilter_by_keys(history_df, unlabelled_df, self._keys), self._keys
                )
            ) as latest_df:
                labelled_df = label_records(
                    unlabelled_df, latest_df, self._keys
                ).select("*", load_time_column())
                self.audit.replace_partitions(
                    labelled_df, relabel_dates, batch_id=batch_id
                )

        closed_dates = sorted(self.audit.partitions())[:-1]
        if any(day > state_date or day >= min_date for day in closed_dates):
            # The state table lacks only this batch's records and those stored while their date was still open.
            pending_df = self._stored(
                [
                    day
                    for day in closed_dates
                    if day > state_date and day in audit_dates
                ],
                like=records,
            )
            incoming_df = records.filter(F.col("batch_date") <= closed_dates[-1])
            self._known.merge(
                self._versions(pending_df.unionByName(incoming_df)),
                through=closed_dates[-1],
            )

    def result(self) -> DataFrame:
        return self.audit.read()

    def _stored(self, dates: Sequence[str], like: DataFrame) -> DataFrame:
        """Read the audit records for the given dates, without their labels."""
        return self.audit.read(partitions=dates, if_missing=like.schema).select(
            quote_names(like.columns)
        )

    def _versions(self, records: DataFrame) -> DataFrame:
        return fingerprinted(records, self._keys).select(
            *quote_names(self._keys), *ENVELOPE_COLUMNS, DIGEST_COLUMN
        )


class ReplicaUpdater(StreamJob):
    """Update ``output_dir/replica`` with the latest record per key, regardless of batching or arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str],
        snapshot: DataFrame,
    ):
        super().__init__(output_dir)
        self.replica = Replica(spark, f"{output_dir}/replica", keys)
        self._snapshot = snapshot

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.replica.seed(self._snapshot)
        return self.replica.conformed(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.replica.records.merge(batch_df)

    def result(self) -> DataFrame:
        return self.replica.read()


def _with_known_flag(digests_df: DataFrame) -> DataFrame:
    return digests_df.withColumn("__known", F.lit(True))


def _with_equal_flag(variants_df: DataFrame) -> DataFrame:
    return variants_df.withColumn("__equal", F.lit(True))
