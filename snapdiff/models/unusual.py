"""Rank a run's updates by how anomalous they are relative to historical updates.

An update's *features* are the set of changed columns and, for each column, the kind of change and (for
amounts) its magnitude. The anomaly score is the total surprisal of these features, in nats.
Formatting-only text changes are considered harmless, however rare, and produce no feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    array_literal,
    evaluate_once,
    columns_except,
    pack_struct,
    quote_names,
)
from snapdiff.labels import UPDATE, has_flag
from snapdiff.operators.cells import changed_cells
from snapdiff.operators.feed import ORDER_COLUMNS, is_upsert
from snapdiff.operators.pairing import pair_images, unambiguous_rows
from snapdiff.operators.skew import lookup_join
from snapdiff.operators.timeline import LastNonNullBefore, Timeline
from snapdiff.sources.ordered import write_in_order
from snapdiff.sources.scratch import materialize, new_scratch_path

# Sizes are log ratios. Floor the spread at 1% so that small deviations are not scored as anomalies.
MIN_SPREAD = 0.01
# Degrees of freedom of the Student's t-distribution used to model sizes.
DEGREES_OF_FREEDOM = 6

_FEATURE_KEY = ["subject", "kind"]
# Sentinel subject for the feature whose kind is the list of changed columns.
_COMBINATION = "*"


@dataclass(frozen=True)
class UpdateProfile:
    """Baseline feature statistics of historical updates.

    ``traits`` holds each feature's key count (``votes``) and its 10th, 50th and 90th size percentiles (``sizes``).
    ``subject_votes`` maps each subject to the total count across its features.
    """

    keys: Sequence[str]
    amounts: Sequence[str]
    traits: DataFrame
    subject_votes: dict[str, int]

    @classmethod
    def learn(
        cls,
        base: DataFrame,
        feed: DataFrame,
        keys: Sequence[str],
        amount_columns: Sequence[str],
    ) -> UpdateProfile:
        """Fit the profile on a feed's updates. Each key counts once per feature, so hot keys cannot dominate."""
        features = _extract_features(
            _extract_past_updates(base, feed, keys), keys, amount_columns
        )
        key_features = features.groupBy("key", *_FEATURE_KEY).agg(
            F.min_by("size", F.xxhash64("size")).alias("size")
        )
        aggregates = F.count("*").alias("votes"), F.percentile_approx(
            "size", [0.1, 0.5, 0.9]
        ).alias("sizes")
        feature_stats = materialize(key_features.groupBy(_FEATURE_KEY).agg(*aggregates))
        return cls(
            keys,
            amount_columns,
            feature_stats,
            dict(feature_stats.groupBy("subject").agg(F.sum("votes")).collect()),
        )

    def rank(self, prev: DataFrame, curr: DataFrame) -> DataFrame:
        """Return each updated key's ``rank`` (1 is most anomalous), ``score``, ``changed_columns`` and ``reason``.

        ``reason`` describes the feature that contributes most to the score.
        """
        updates = pair_images(prev, curr, self.keys, "inner").filter(has_flag(UPDATE))
        features = lookup_join(
            _extract_features(updates, self.keys, self.amounts),
            self.traits,
            _FEATURE_KEY,
        ).withColumn("cost", self._cost())
        totals = features.groupBy("key", "changed_columns").agg(
            F.sum(F.col("cost").cast("decimal(8, 4)")).cast("double").alias("score"),
            F.max(F.struct("cost", "subject", "kind", "size")).alias("worst"),
        )
        scored_df = totals.select(
            "key.*",
            "score",
            "changed_columns",
            _describe_feature(F.col("worst")).alias("reason"),
        )
        sort_order = [F.desc("score"), *quote_names(self.keys)]
        ranked_df = write_in_order(
            materialize(scored_df),
            sort_order,
            new_scratch_path(curr.sparkSession, "ranking"),
        )
        return ranked_df.withColumnRenamed("row_no", "rank")

    def _cost(self) -> Column:
        """Return the surprisal of a feature's kind given its subject, plus the surprisal of its size.

        Unseen kinds get a pseudocount of 0.5.
        """
        subjects = self.subject_votes.keys()
        totals = self.subject_votes.values()
        total = F.map_from_arrays(
            array_literal(subjects, "string"), array_literal(totals, "bigint")
        )[F.col("subject")]
        kind_surprisal = F.log(
            (F.zeroifnull(total) + 1) / F.coalesce("votes", F.lit(0.5))
        )
        p10, median, p90 = (F.col("sizes")[position] for position in range(3))
        deviation = (F.col("size") - median) / F.greatest(
            (p90 - p10) / 2, F.lit(MIN_SPREAD)
        )
        size_surprisal = (
            (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(deviation**2 / DEGREES_OF_FREEDOM)
        )
        return F.when(F.col("kind") == "", 0.0).otherwise(
            kind_surprisal + F.zeroifnull(size_surprisal)
        )


def _extract_past_updates(
    base: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` images for each upsert in the feed whose key has a previous state."""
    image = pack_struct(columns_except(base, keys)).alias("after")
    upserts = feed.filter(is_upsert()).select(*quote_names(keys), *ORDER_COLUMNS, image)
    # Base rows have nulls in the order columns, so they sort first.
    initial_state = unambiguous_rows(base, keys).select(*quote_names(keys), image)
    timeline = Timeline(
        upserts.unionByName(initial_state, allowMissingColumns=True),
        keys,
        ORDER_COLUMNS,
    )
    return timeline.with_columns(before=LastNonNullBefore(F.col("after"))).rows.filter(
        "before IS NOT NULL"
    )


def _extract_features(
    pairs: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Return one row per changed pair and feature: ``key``, ``changed_columns``, ``subject``, ``kind``, ``size``."""
    changes = pairs.select(
        pack_struct(keys).alias("key"),
        evaluate_once(changed_cells(pairs)).alias("cells"),
    )
    changes = changes.filter("size(cells) > 0").select(
        "key",
        F.array_join("cells.column_name", ",").alias("changed_columns"),
        F.filter("cells", _is_substantive_change).alias("cells"),
    )
    combination = F.struct(
        F.lit(_COMBINATION).alias("column_name"),
        F.lit("").alias("old_value"),
        F.array_join("cells.column_name", ",").alias("new_value"),
    )
    subject = F.col("column_name")
    old = F.col("old_value")
    new = F.col("new_value")
    kind = (
        F.when(subject == _COMBINATION, new)
        .when(old.isNull(), "filled")
        .when(new.isNull(), "cleared")
        .when(F.trim(new) == "", "blanked")
        .otherwise("altered")
    )
    log_ratio = F.when(
        subject.isin(list(amount_columns)), _signed_log(new) - _signed_log(old)
    )
    return (
        changes.select(
            "key", "changed_columns", F.inline(F.array_append("cells", combination))
        )
        .select(
            "key",
            "changed_columns",
            subject.alias("subject"),
            kind.alias("kind"),
            log_ratio.alias("size"),
        )
        .withColumn("size", F.when(F.abs("size") < math.inf, F.col("size")))
    )


def _is_substantive_change(cell: Column) -> Column:
    """Check whether a cell changed in more than case, Unicode normalization form or surrounding spaces."""
    old, new = (
        F.collate(F.trim(cell[name]), "UNICODE_CI")
        for name in ("old_value", "new_value")
    )
    return ~old.eqNullSafe(new)


def _describe_feature(feature: Column) -> Column:
    factor = F.when(
        feature["size"].isNotNull(),
        F.format_string("by a factor of %.3g", F.exp(feature["size"])),
    )
    return (
        F.when(feature["kind"] == "", "only spelling")
        .when(feature["subject"] == _COMBINATION, "combination of columns")
        .otherwise(F.concat_ws(" ", feature["subject"], feature["kind"], factor))
    )


def _signed_log(text: Column) -> Column:
    """Apply asinh, a log-like transform that handles zero and negative amounts. Differences approximate log ratios."""
    return F.asinh(text.try_cast("double"))
