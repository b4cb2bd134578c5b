"""Match deletes to inserts that represent the same record under a new key, even if its names also changed.

Implements Fellegi-Sunter (1969) record linkage. The m-probabilities (agreement among matches) are estimated
from rows that kept their key, and the u-probabilities (agreement among non-matches) from random pairs of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from snapdiff.functions.columns import TypedColumn, array_literal, column
from snapdiff.functions.equality import equality_exprs, null_safe_equals
from snapdiff.labels import DELETE, INSERT, UNCHANGED, UPDATE, has_flag
from snapdiff.operators.pairing import pair_images, paired_values
from snapdiff.operators.skew import lookup_join
from snapdiff.sources.scratch import materialize, materialize_and_count

# Agreement levels for a pair of values. CLOSE means within two edits for strings, or within 15% for numbers.
COMPARISON_LEVELS = EQUAL, CLOSE, DIFFERENT, MISSING = range(4)
CLOSE_EDIT_DISTANCE = 2
CLOSE_RELATIVE_TOLERANCE = 0.15
# Blocks with more pairs than this are split on additional columns before candidate pairs are generated.
BLOCK_PAIRS = 16


@dataclass(frozen=True)
class RekeyModel:
    """Record linkage model consisting of match weights and blocking keys.

    ``evidence`` holds each column's match weight (log likelihood ratio) for each of ``COMPARISON_LEVELS``.
    ``signatures`` holds the blocking keys: sets of columns that some change left untouched. Deleted and inserted
    rows with the same values for a blocking key form a *block*, and only pairs within a block are scored.
    """

    evidence: dict[str, list[float]]
    signatures: list[list[str]]

    @classmethod
    def learn(
        cls,
        matched_df: DataFrame,
        key: str,
        identifiers: Sequence[Sequence[str]],
        max_non_matches: int,
    ) -> RekeyModel:
        """Fit the model on the before and after images of keys present in both snapshots.

        ``identifiers`` are groups of columns that identify a record, such as the parts of a name. They change
        far more often when the key also changes, so disagreement on them is only lightly penalized.
        Chance agreement is estimated from at most ``max_non_matches`` non-matching pairs.
        """
        names = matched_df.schema["after"].dataType.names
        levels = _comparison_vector(matched_df).alias("levels")
        identifier_columns = {name for group in identifiers for name in group}
        matches = matched_df.select(F.lit(True).alias("is_same"), "before", "after")
        pairs = matches.union(
            _sample_non_matching_pairs(matched_df, key, max_non_matches).select(
                F.lit(False), "before", "after"
            )
        )
        patterns = materialize(pairs.groupBy("is_same", levels).count())

        level_groups = patterns.select(
            "is_same", F.posexplode("levels"), "count"
        ).groupBy("is_same", "pos", "col")
        counts = Counter(
            {
                tuple(group_key): count
                for *group_key, count in level_groups.sum("count").collect()
            }
        )
        weights = {}
        for position, name in enumerate(names):
            m_probs, u_probs = (
                _smoothed_proportions(
                    [counts[is_match, position, level] for level in COMPARISON_LEVELS]
                )
                for is_match in (True, False)
            )
            if name in identifier_columns:
                m_probs = [(prob + 1 / len(COMPARISON_LEVELS)) / 2 for prob in m_probs]
            weights[name] = [
                0.0 if level == MISSING else math.log(m_probs[level] / u_probs[level])
                for level in COMPARISON_LEVELS
            ]
        return cls(
            weights,
            [
                *map(list, identifiers),
                *_find_unchanged_column_sets(
                    patterns.filter("is_same"), names, identifier_columns
                ),
            ],
        )

    def match(
        self, changes: DataFrame, key: str, prior: float, min_probability: float
    ) -> DataFrame:
        """Return mutual best matches between deleted and inserted keys, given the ``prior`` match probability."""
        deletes = changes.filter(has_flag(DELETE)).select(
            column(key).alias("old_key"), "before"
        )
        inserts = changes.filter(has_flag(INSERT)).select(
            column(key).alias("new_key"), "after"
        )
        weights = array_literal(self.evidence.values(), "array<double>")
        terms = F.zip_with(
            weights, _comparison_vector(changes), lambda weight, level: weight[level]
        )
        match_weight = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        pairs = (
            self._candidates(changes, key)
            .join(deletes, "old_key")
            .join(inserts, "new_key")
        )

        # Each key has a bounded number of candidates per blocking key, which bounds the window partition size.
        def is_best_for(partition_key: str, tiebreaker: str) -> Column:
            return (
                F.row_number().over(
                    Window.partitionBy(partition_key).orderBy(
                        F.desc("evidence"), tiebreaker
                    )
                )
                == 1
            )

        odds = F.exp(F.least("evidence", F.lit(500.0))) * (prior / (1 - prior))
        total_odds = F.greatest(
            *(
                F.sum(odds).over(Window.partitionBy(partition_key))
                for partition_key in ("old_key", "new_key")
            )
        )
        return (
            pairs.select("old_key", "new_key", match_weight.alias("evidence"))
            .withColumn("probability", odds / (1 + total_odds))
            .withColumn(
                "is_mutual",
                is_best_for("new_key", "old_key") & is_best_for("old_key", "new_key"),
            )
            .filter(F.col("is_mutual") & (F.col("probability") >= min_probability))
            .select("old_key", "new_key", "probability", "evidence")
            .withColumnsRenamed({"old_key": f"old_{key}", "new_key": f"new_{key}"})
        )

    def _candidates(self, changes: DataFrame, key: str) -> DataFrame:
        """Generate candidate pairs within small blocks, splitting oversized ones on more columns, most stable first.

        Blocks still oversized after using every column are dropped: their pairs all tie, so none is a likely match.
        """
        values = paired_values(changes).values()
        names = list(self.evidence)
        hash_inputs = [
            equality_exprs(TypedColumn(F.coalesce(old.column, new.column), old.type))
            for old, new in values
        ]
        hashes = F.array(
            [
                F.xxhash64(F.lit(position), *exprs)
                for position, exprs in enumerate(hash_inputs)
            ]
        ).alias("hashes")
        unmatched_df = changes.filter(has_flag(DELETE, INSERT))
        hashed_df = materialize(
            unmatched_df.select(
                column(key).alias("key"), has_flag(DELETE).alias("gone"), hashes
            )
        )
        blocking_keys = [
            [names.index(name) for name in signature] for signature in self.signatures
        ]

        def hash_block(positions: Column) -> Column:
            return F.aggregate(
                positions,
                F.lit(0).cast("long"),
                lambda acc, index: acc.bitwiseXOR(F.col("hashes")[index]),
            )

        blocks = F.transform(array_literal(blocking_keys, "array<int>"), hash_block)
        blocked_df = _filter_shared_blocks(
            hashed_df.select(
                "key", "gone", F.posexplode(blocks).alias("number", "block")
            )
        )

        stability_order = sorted(
            range(len(names)),
            key=lambda position: self.evidence[names[position]][DIFFERENT],
        )
        extended_keys = [
            list(
                accumulate(
                    ([index] for index in stability_order if index not in blocking_key),
                    initial=blocking_key,
                )
            )[1:]
            for blocking_key in blocking_keys
        ]
        sub_blocks = F.transform(
            array_literal(extended_keys, "array<array<int>>")[F.col("number")],
            hash_block,
        )
        oversized_df = blocked_df.filter("is_large").join(hashed_df, ["key", "gone"])
        refined_df = _filter_shared_blocks(
            oversized_df.select(
                "key", "gone", F.explode(sub_blocks).alias("block")
            ).distinct()
        )

        by_block = (
            blocked_df.drop("number")
            .unionByName(refined_df)
            .filter("NOT is_large")
            .groupBy("block")
        )
        block_members = by_block.agg(
            F.expr("collect_set(IF(gone, key, NULL)) AS old"),
            F.expr("collect_set(IF(gone, NULL, key)) AS new"),
        )
        pairs = block_members.selectExpr("explode(old) AS old_key", "new").selectExpr(
            "old_key", "explode(new) AS new_key"
        )
        return pairs.distinct()


def match_reissued_keys(
    prev: DataFrame,
    curr: DataFrame,
    key: str,
    identifiers: Sequence[Sequence[str]],
    reissued_share: float = 0.1,
    min_probability: float = 0.5,
    max_non_matches: int = 50_000,
) -> DataFrame:
    """Fit a :class:`RekeyModel` on two snapshots and apply it to their deletes and inserts.

    Each key appears in at most one pair. ``reissued_share`` is the assumed fraction of deletes that were rekeyed.
    """
    pairs = pair_images(
        _normalize_text_columns(prev, key), _normalize_text_columns(curr, key), [key]
    )
    changes, insert_count = materialize_and_count(pairs, has_flag(INSERT))
    model = RekeyModel.learn(
        changes.filter(has_flag(UPDATE, UNCHANGED)), key, identifiers, max_non_matches
    )
    return model.match(
        changes, key, reissued_share / max(insert_count, 1), min_probability
    )


def _filter_shared_blocks(blocked_df: DataFrame) -> DataFrame:
    """Keep rows whose ``block`` contains both deletes and inserts, flagging oversized blocks with ``is_large``."""
    blocked_df = materialize(blocked_df)
    sizes = blocked_df.groupBy("block").agg(
        F.expr("double(count_if(gone)) * count_if(NOT gone) AS pairs")
    )
    blocks = sizes.filter("pairs > 0").select(
        "block", (F.col("pairs") > BLOCK_PAIRS).alias("is_large")
    )
    return materialize(lookup_join(blocked_df, materialize(blocks), ["block"], "inner"))


def _normalize_text_columns(df: DataFrame, key: str) -> DataFrame:
    """Trim and lowercase non-key string columns, replacing blank strings with null."""
    string_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name != key
    ]
    return df.withColumns(
        {
            name: F.lower(F.nullif(F.trim(column(name)), F.lit("")))
            for name in string_columns
        }
    )


def _comparison_vector(pairs: DataFrame) -> Column:
    """Return an array with the comparison level of each column's before and after values."""
    levels = []
    for old, new in paired_values(pairs).values():
        level = F.when(F.isnull(old.column) | F.isnull(new.column), MISSING).when(
            null_safe_equals(old, new), EQUAL
        )
        if isinstance(old.type, StringType):
            level = level.when(
                F.levenshtein(old.column, new.column, CLOSE_EDIT_DISTANCE) >= 0, CLOSE
            )
        elif isinstance(old.type, NumericType):
            level = level.when(
                F.abs(F.try_divide(new.column, old.column) - 1)
                <= CLOSE_RELATIVE_TOLERANCE,
                CLOSE,
            )
        levels.append(level.otherwise(DIFFERENT))
    return F.array(levels)


def _smoothed_proportions(counts: Sequence[int]) -> list[float]:
    """Convert counts to proportions, using additive smoothing to avoid zeros."""
    return [(count + 0.5) / (sum(counts) + 0.5 * len(counts)) for count in counts]


def _sample_non_matching_pairs(
    matched_df: DataFrame, key: str, max_pairs: int
) -> DataFrame:
    """Sample pseudorandom pairs of one key's before image and another key's after image."""
    num_buckets = max(1, min(max_pairs, matched_df.count() // 2))
    bucket = F.pmod(F.xxhash64(F.lit(1), column(key)), num_buckets)
    sort_hash = F.xxhash64(F.lit(2), column(key))
    pairs = matched_df.groupBy(bucket).agg(
        F.min_by("before", sort_hash).alias("before"),
        F.max_by("after", sort_hash).alias("after"),
        F.count("*").alias("members"),
    )
    return pairs.filter("members > 1")


def _find_unchanged_column_sets(
    patterns: DataFrame, names: Sequence[str], identifier_columns: set[str]
) -> list[list[str]]:
    """Return each distinct set of non-identifier columns that was unchanged for at least one key."""
    eligible = array_literal(
        (None if name in identifier_columns else name for name in names), "string"
    )
    unchanged_columns = F.array_compact(
        F.zip_with(eligible, "levels", lambda name, level: F.when(level == EQUAL, name))
    )
    return sorted(
        row[0]
        for row in patterns.select(unchanged_columns).distinct().collect()
        if row[0]
    )
