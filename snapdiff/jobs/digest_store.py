"""Change detection between runs that stores only keys and row digests instead of full rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from snapdiff.functions.columns import has_non_null_key, columns_except, quote_names
from snapdiff.functions.digest import DIGEST_COLUMN, with_row_digest
from snapdiff.labels import FLAG
from snapdiff.operators.comparison import label_against_digests
from snapdiff.operators.skew import lookup_join
from snapdiff.operators.validation import check_reserved_columns, check_keys
from snapdiff.sources.versioned import VersionedTable


class DigestStore:
    """Stores the distinct (key, digest) pairs from the latest run in which each key appeared.

    A digest takes 16 bytes with ``xxhash`` and 32 with ``sha256``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        digest: Literal["xxhash", "sha256"] = "xxhash",
    ):
        self.table = VersionedTable(spark, path)
        self._keys = list(keys)
        self._digest = digest

    def run(self, df: DataFrame, run_id: str) -> DataFrame:
        """Flag each row against the digests stored before this run, then update the store.

        A row is unchanged if it matches any stored digest for its key. The update is atomic, and
        retrying the latest ``run_id`` returns the same flags, so a consumer that fails after the
        commit loses no changes.

        Raises:
            ValueError: If the columns or their types differ from those used to compute the stored digests.
        """
        keys, latest = self._keys, self.table.latest()
        check_keys(keys, rows=df)
        check_reserved_columns(df)
        digest_config = {
            "digest": self._digest,
            "keys": keys,
            "columns": dict(df.dtypes),
        }
        if latest.notes.get("recipe", digest_config) != digest_config:
            raise ValueError(
                f"the stored digests were made from {latest.notes['recipe']}, not from {digest_config}"
            )

        hashed_df = with_row_digest(
            df, sorted(columns_except(df, keys)), DIGEST_COLUMN, self._digest
        )
        curr_digests = hashed_df.filter(has_non_null_key(keys)).select(
            *quote_names(keys), DIGEST_COLUMN
        )
        is_retry = latest.notes.get("run_id") == run_id
        prev_digests = self.table.read(
            latest.number - 1 if is_retry else latest.number,
            if_missing=curr_digests.schema,
        )
        if not is_retry:
            retained_digests = lookup_join(
                prev_digests,
                curr_digests.drop(DIGEST_COLUMN).distinct(),
                keys,
                "left_anti",
            )
            self.table.overwrite(
                curr_digests.distinct().unionByName(retained_digests),
                run_id=run_id,
                recipe=digest_config,
            )
        return label_against_digests(hashed_df, prev_digests, keys).select(
            *quote_names(df.columns), FLAG
        )
