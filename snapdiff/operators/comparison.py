"""Core change detection: classify the rows of a current table against a previous snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    column,
    columns_except,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import DIGEST_COLUMN, get_digest_function
from snapdiff.functions.numbers import safe_cast
from snapdiff.labels import (
    DELETE,
    FLAG,
    INSERT,
    UNCHANGED,
    UPDATE,
    change_flag,
    load_time_column,
    resolve_run_time,
)
from snapdiff.operators.alignment import AlignedTable, align_schemas, schema_drift
from snapdiff.operators.copies import may_have_heavy_duplicates, repeat_rows
from snapdiff.operators.sizing import (
    is_known_empty,
    is_small,
    measure_join_side,
    prefilter_by_keys,
)
from snapdiff.operators.skew import (
    NO_KEY,
    PAIRS_PER_ROW,
    HotPairs,
    balanced_join,
    find_hot_keys,
    find_hot_pairs,
    lookup_join,
    size_aware_lookup_join,
    recheck_hot_keys,
)
from snapdiff.operators.validation import check_reserved_columns

log = logging.getLogger(__name__)

# Internal columns of the join result: a presence flag for each side, and the value carried from the previous row.
IN_PREV = "__in_prev"
IN_CURR = "__in_curr"
CARRIED = "__carried"


class ChangeSet(NamedTuple):
    """Current rows split by change type. All three DataFrames share the same columns and load timestamp."""

    inserts: DataFrame
    updates: DataFrame
    unchanged: DataFrame


class Comparison:
    """A validated comparison of ``curr`` against ``prev`` on business keys.

    Results contain the keys, then the current table's other columns, ``cdc_flag`` and ``load_timestamp``.
    By default, a key containing null never matches. A key with m previous and n current rows produces
    m * n pairs, each classified independently. Only the keys and one digest per row are shuffled from
    the previous table.

    Args:
        ignore: Non-key columns that are included in the output but excluded from change detection.
        allow_added_columns: Accept columns missing from ``prev``, treating their previous values as null.
        null_safe_keys: Use null-safe equality for key columns.
        small_side: Hint that one side is small, to avoid shuffling the other. The hint is ignored if that
            side's measured size is too large.
        digest: ``xxhash``, ``sha256``, ``delimited`` or ``exact``; see :mod:`snapdiff.functions.digest`.
        load_time: The run's load timestamp. Defaults to the current time.

    Raises:
        ValueError: If the arguments are invalid. Raised before any data is read.
    """

    def __init__(
        self,
        prev: DataFrame,
        curr: DataFrame,
        keys: Sequence[str],
        *,
        ignore: Sequence[str] = (),
        allow_added_columns: bool = False,
        null_safe_keys: bool = False,
        small_side: Literal["prev", "curr"] | None = None,
        digest: str = "xxhash",
        load_time: datetime | None = None,
    ):
        self.prev, self.curr = align_schemas(
            prev, curr, keys, ignore, allow_added_columns
        )
        check_reserved_columns(curr)
        if small_side not in (None, "prev", "curr"):
            raise ValueError(
                f"small_side must be 'prev', 'curr' or None, not {small_side!r}"
            )
        self.keys = list(keys)
        self.columns = [*keys, *columns_except(curr, keys)]
        self.load_time = resolve_run_time(load_time)
        self.drift = schema_drift(prev, curr)
        self._small_side = small_side
        self._null_safe_keys = null_safe_keys
        self._digest_of = get_digest_function(digest)
        self._join_keys = [f"__key{position}" for position in range(len(keys))]
        if self.drift:
            log.info("The layout changed: %s", self.drift)

    def audit(self, full_snapshot: bool = False) -> DataFrame:
        """Return every current row with its change flag, using a single join.

        A key missing from an incremental load is not a delete. Only with ``full_snapshot`` does each
        unmatched previous row produce a ``D`` row, containing its key and nulls in the non-key columns.
        """
        if full_snapshot:
            coalesced_keys = {
                key: F.coalesce(column(key), column(CARRIED, key)) for key in self.keys
            }
            joined = self.matches(
                "full", carry=F.struct(self._prev_keys_as_current())
            ).withColumns(coalesced_keys)
        else:
            joined = self.matches("left")
        return self._delivered(
            joined, change_flag(F.col(IN_PREV), F.col(IN_CURR), self._equals_match)
        )

    def inserts(self) -> DataFrame:
        """Return current rows whose key is not in ``prev``. Only the key columns of ``prev`` are read."""
        curr = self._keyed(self.curr, "*")
        prev_keys = self._narrowed(self._keyed(self.prev))
        join_fn = size_aware_lookup_join if self._small_side == "prev" else lookup_join
        return self._delivered(
            join_fn(curr, prev_keys.distinct(), self._join_keys, "left_anti"),
            F.lit(INSERT),
        )

    def updates(self) -> DataFrame:
        """Return the current row of each matched pair whose values differ."""
        return self._delivered(self.differing_matches(), F.lit(UPDATE))

    def unchanged(self) -> DataFrame:
        """Return the current row of each equal pair. Joining on the digest too avoids generating differing pairs."""
        curr = self._curr_rows().withColumn(DIGEST_COLUMN, self._curr_digest)
        prev = self._prev_rows()
        keys = [*self._join_keys, DIGEST_COLUMN]
        if self._suits_broadcast(prev):
            pairs = curr.join(F.broadcast(prev), keys)
        else:
            pairs = balanced_join(
                curr,
                self._shuffled(prev),
                keys,
                "inner",
                None if may_have_heavy_duplicates(self._hot) else {},
            )
        return self._delivered(pairs, F.lit(UNCHANGED))

    def deletes(self) -> DataFrame:
        """Return the key of each previous row with no match in ``curr``. Only meaningful for full snapshots."""
        prev = self._keyed(self.prev, *self._prev_keys_as_current())
        curr_keys = self._keyed(self.curr).distinct()
        deleted = lookup_join(prev, curr_keys, self._join_keys, "left_anti")
        return self._delivered(
            deleted.unionByName(self.curr.rows.limit(0), allowMissingColumns=True),
            F.lit(DELETE),
        )

    def split(self) -> ChangeSet:
        """Return inserts, updates and unchanged rows, each with its own optimised query plan.

        If all three are needed, persisting :meth:`audit` once is cheaper than running three plans.
        """
        return ChangeSet(self.inserts(), self.updates(), self.unchanged())

    def label_once(self) -> DataFrame:
        """Return exactly one row per current row, flagged unchanged if it equals any of its ``match_count`` matches."""
        curr = self._keyed(self.curr, "*", self._curr_digest.alias(DIGEST_COLUMN))
        prev_digests = self._narrowed(self._prev_rows())
        return label_against_digests(curr, prev_digests, self._join_keys).select(
            *quote_names(self.columns), FLAG, "match_count"
        )

    def matches(
        self, how: Literal["inner", "left", "full"], carry: Column | None = None
    ) -> DataFrame:
        """Join current rows to previous rows by key, so callers can apply custom classification rules.

        The result contains the current table's columns, ``IN_PREV`` and ``IN_CURR``. If ``carry`` is given,
        it is evaluated on the previous row and returned as ``CARRIED``.
        """
        curr = self._curr_rows()
        prev = self._prev_rows(carry)
        if how != "full" and self._suits_broadcast(prev):
            return curr.join(F.broadcast(prev), self._join_keys, how)
        return balanced_join(
            curr,
            prev if how == "full" else self._shuffled(prev),
            self._join_keys,
            how,
            self._hot,
        )

    def differing_matches(self, carry: Column | None = None) -> DataFrame:
        """Like :meth:`matches`, but return only the matched pairs whose values differ.

        When a key may be heavily duplicated, identical previous rows are aggregated to a count before the
        join, so the cost scales with the output size rather than the number of equal pairs.
        """
        curr = self._curr_rows()
        prev = self._prev_rows(carry)
        keys = self._join_keys
        is_changed = ~self._equals_match
        if self._suits_broadcast(prev):
            return curr.join(F.broadcast(prev), keys).filter(is_changed)
        if not self._prev_multiplies:
            return balanced_join(
                curr, self._shuffled(prev), keys, "inner", self._hot
            ).filter(is_changed)
        carried_aggs = [] if carry is None else [F.first(CARRIED).alias(CARRIED)]
        prev_counts = prev.groupBy(*keys, IN_PREV, DIGEST_COLUMN).agg(
            F.count("*").alias("__copies"), *carried_aggs
        )
        return repeat_rows(
            balanced_join(curr, self._shuffled(prev_counts), keys, "inner").filter(
                is_changed
            ),
            "__copies",
        )

    def _suits_broadcast(self, prev: DataFrame) -> bool:
        """Return True if the previous side is safe to broadcast.

        Unless known to be empty, it must be estimated or hinted to be small, pass a size check, and cause
        no excessive join fan-out on a hot key.
        """
        if is_known_empty(prev):
            return True
        if not (self._small_side == "prev" or is_small(prev)):
            return False
        fits_broadcast, max_rows_per_key = measure_join_side(prev, self._join_keys)
        return fits_broadcast and not (
            max_rows_per_key > PAIRS_PER_ROW and self._prev_multiplies
        )

    def _shuffled(self, prev: DataFrame) -> DataFrame:
        """Prepare ``prev`` for a shuffle join. The hint stops Spark from broadcasting it based on a low size estimate."""
        return prev.hint("merge") if is_small(prev) else self._narrowed(prev)

    def _keyed(self, side: AlignedTable, *columns: Column | str) -> DataFrame:
        """Select the join keys of ``side``, plus any additional ``columns``."""
        keys = list(side.keys.values())
        if self._null_safe_keys:
            # Nulls compare equal inside a struct. The flag distinguishes a null key from one whose cast failed.
            null_flags = [
                F.isnull(name).alias("is_null") for name in quote_names(side.keys)
            ]
            keys = [
                F.struct(key.alias("key"), null_flag)
                for key, null_flag in zip(keys, null_flags)
            ]
        return side.rows.select(
            *(key.alias(name) for key, name in zip(keys, self._join_keys)), *columns
        )

    def _curr_rows(self) -> DataFrame:
        return self._keyed(self.curr, "*", F.lit(True).alias(IN_CURR))

    def _prev_rows(self, carry: Column | None = None) -> DataFrame:
        carried_columns = [] if carry is None else [carry.alias(CARRIED)]
        return self._keyed(
            self.prev,
            F.lit(True).alias(IN_PREV),
            self._prev_digest.alias(DIGEST_COLUMN),
            *carried_columns,
        )

    def _narrowed(self, prev: DataFrame) -> DataFrame:
        return (
            prefilter_by_keys(prev, self._keyed(self.curr), self._join_keys)
            if self._small_side == "curr"
            else prev
        )

    def _prev_keys_as_current(self) -> list[Column]:
        prev_keys = zip(self.keys, get_typed_columns(self.prev.rows, self.keys))
        return [
            safe_cast(key, self.curr.rows.schema[name].dataType).alias(name)
            for name, key in prev_keys
        ]

    def _delivered(self, rows: DataFrame, flag: Column) -> DataFrame:
        return rows.select(
            *quote_names(self.columns),
            flag.alias(FLAG),
            load_time_column(self.load_time),
        )

    @property
    def _equals_match(self) -> Column:
        """True where the digests match. Only the previous digest is shuffled; the current row is hashed after the join."""
        return F.col(DIGEST_COLUMN) == self._curr_digest

    @cached_property
    def _prev_digest(self) -> Column:
        return (
            self._digest_of(self.prev.values.values())
            if self.drift
            else self._curr_digest
        )

    @cached_property
    def _curr_digest(self) -> Column:
        return self._digest_of(self.curr.values.values())

    @cached_property
    def _hot(self) -> HotPairs:
        return find_hot_pairs(
            self._keyed(self.curr), self._keyed(self.prev), self._join_keys
        )

    @property
    def _prev_multiplies(self) -> bool:
        """True if any hot key has more than ``PAIRS_PER_ROW`` previous rows, causing excessive join fan-out."""
        return any(
            prev_count > PAIRS_PER_ROW
            for key, (_, prev_count) in self._hot.items()
            if key != NO_KEY
        )


def label_against_digests(
    rows: DataFrame, stored_digests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``cdc_flag`` and ``match_count`` by comparing each row's digest with stored (key, digest) pairs.

    Uses two lookup joins instead of a many-to-many join, so the cost stays linear even when a key is
    heavily duplicated on both sides.
    """
    digest_keys = [*keys, DIGEST_COLUMN]
    hot_keys = find_hot_keys(rows, keys)
    hot_digest_keys = recheck_hot_keys(rows, digest_keys, hot_keys)
    counts = stored_digests.groupBy(quote_names(keys)).agg(
        F.count("*").alias("match_count")
    )
    distinct_digests = (
        stored_digests.select(quote_names(digest_keys))
        .distinct()
        .withColumn("__equal", F.lit(True))
    )
    joined = lookup_join(
        lookup_join(rows, counts, keys, hot=hot_keys),
        distinct_digests,
        digest_keys,
        hot=hot_digest_keys,
    )
    flag = change_flag(F.isnotnull("match_count"), F.lit(True), F.col("__equal"))
    return joined.withColumns(
        {FLAG: flag, "match_count": F.coalesce("match_count", F.lit(0))}
    ).drop("__equal")
