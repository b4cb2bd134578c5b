"""Predict which rows will be updated or deleted in the next snapshot."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    any_of,
    array_literal,
    column,
    has_non_null_key,
    is_true,
    quote_names,
)
from snapdiff.labels import INSERT, UNCHANGED, UPDATE, has_flag
from snapdiff.operators.archive import NEXT_FLAG, SNAPSHOT_DATE, Archive, on_dates
from snapdiff.operators.skew import lookup_join
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize

# An amount that changes by more than this factor is probably a data error that will be corrected.
JUMP_FACTOR = 1.5
# Pseudo-count used to smooth each group's change rate toward the overall rate.
SMOOTHING_ROWS = 2.0
# Precision of the Gaussian prior on each weight, and the prior pseudo-count for each label.
RIDGE_PENALTY = 5.0
PRIOR_ROWS = 0.5
# Round stored weights, because their low-order digits depend on task completion order.
STORED_DIGITS = 6


@dataclass(frozen=True)
class ChangePropensity:
    """Logistic regression on a row's ``categories``, last change type, null values, and jumps in its ``amounts``.

    Each row belongs to one *group* per categorical column and one for their combination. Every group, however
    rare, is target-encoded as a *lift*: the log-odds of its smoothed change rate minus the overall log-odds.
    Using lifts as features keeps the number of weights small regardless of cardinality.

    A row's features use only its own snapshot and the previous one, to avoid leaking future data. The
    ``path`` directory stores the lifts as a Parquet table and the weights as JSON.
    """

    path: str
    categories: Sequence[str]
    amounts: Sequence[str] = ()

    def train(self, archive: Archive) -> None:
        """Train on every snapshot except the latest, and save the model.

        Rows with identical features are pre-aggregated, so the solver iterates over a table weighted by row count.
        """
        spark = archive.rows.sparkSession
        examples = self._examples(archive).filter("changed IS NOT NULL")
        count_exprs = F.count("*").alias("rows"), F.count_if("changed").alias("changes")
        counts_df = materialize(
            examples.groupBy("groups", "signs", SNAPSHOT_DATE).agg(*count_exprs)
        )
        total_rows, total_changes = counts_df.agg(
            F.sum("rows"), F.sum("changes")
        ).first()
        _compute_group_lifts(
            counts_df, (total_changes + PRIOR_ROWS) / (total_rows + 2 * PRIOR_ROWS)
        ).write.parquet(f"{self.path}/lifts")

        # Per-date fixed effects control for snapshot-wide events, such as an across-the-board raise.
        train_dates = archive.dates[:-1]
        date_one_hot = F.transform(
            array_literal(train_dates, "date"),
            lambda day: (day == F.col(SNAPSHOT_DATE)).cast("double"),
        )
        change_rate = (F.col("changes") / F.col("rows") * total_rows + PRIOR_ROWS) / (
            total_rows + 2 * PRIOR_ROWS
        )
        train_columns = {
            "features": array_to_vector(F.concat("features", date_one_hot)),
            "label": change_rate,
        }
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="rows",
            regParam=RIDGE_PENALTY / total_rows,
            tol=1e-3,
        )
        fitted_model = estimator.fit(
            materialize(self._with_features(spark, counts_df)).withColumns(
                train_columns
            )
        )

        # Assume future snapshots have the median historical date effect.
        weights = fitted_model.coefficients.toArray().tolist()
        model = {
            "intercept": round(
                fitted_model.intercept + median(weights[-len(train_dates) :]),
                STORED_DIGITS,
            ),
            "weights": [
                round(weight, STORED_DIGITS) for weight in weights[: -len(train_dates)]
            ],
        }
        HadoopPath(spark, f"{self.path}/weights.json").create_json(model)

    def score(self, archive: Archive, snapshot_date: date) -> DataFrame:
        """Use the saved model to predict each key's ``probability`` of an update or delete in the next snapshot.

        ``changed`` is the observed label, or null if the archive has no later snapshot yet.
        """
        spark = archive.rows.sparkSession
        date_index = archive.dates.index(snapshot_date)
        model = HadoopPath(spark, f"{self.path}/weights.json").read_json()
        terms = F.zip_with(
            "features",
            array_literal(model["weights"], "double"),
            lambda value, weight: value * weight,
        )
        logit = F.aggregate(
            terms, F.lit(model["intercept"]), lambda acc, term: acc + term
        )
        examples = self._examples(
            archive.only(archive.dates[max(date_index - 1, 0) : date_index + 2])
        ).filter(on_dates([snapshot_date]))
        probability = (1 / (1 + F.exp(-logit))).alias("probability")
        return self._with_features(spark, examples).select(
            *quote_names(archive.keys), "changed", probability
        )

    def _examples(self, archive: Archive) -> DataFrame:
        """Return the keys, snapshot date, ``changed`` label, JSON-encoded ``groups`` and binary indicators (``signs``)."""
        ratios = [
            F.try_divide(column(name), F.lag(column(name)).over(archive.by_key))
            for name in self.amounts
        ]
        has_jump = is_true(
            any_of(~ratio.between(1 / JUMP_FACTOR, JUMP_FACTOR) for ratio in ratios)
        )
        indicators = F.array(
            has_flag(INSERT),
            has_flag(UPDATE),
            has_flag(UNCHANGED),
            ~has_non_null_key(archive.values),
            has_jump,
        )
        group_keys = [
            F.to_json(F.struct(quote_names(names)), {"ignoreNullFields": "false"})
            for names in self._groupings()
        ]
        return archive.trace().select(
            *quote_names(archive.keys),
            SNAPSHOT_DATE,
            (F.col(NEXT_FLAG) != UNCHANGED).alias("changed"),
            F.array(group_keys).alias("groups"),
            indicators.cast("array<double>").alias("signs"),
        )

    def _groupings(self) -> list[tuple[str, ...]]:
        return list(
            dict.fromkeys(
                [tuple(self.categories), *((name,) for name in self.categories)]
            )
        )

    def _with_features(self, spark: SparkSession, df: DataFrame) -> DataFrame:
        """Add ``features``: the binary indicators followed by each group's saved lift (0 for unseen groups)."""
        lifts = spark.read.schema("__group string, __lift double").parquet(
            f"{self.path}/lifts"
        )
        df = df.withColumn("features", F.col("signs"))
        for group_index in range(len(self._groupings())):
            joined = lookup_join(
                df.withColumn("__group", F.col("groups")[group_index]),
                lifts,
                ["__group"],
            )
            df = joined.withColumn(
                "features", F.array_append("features", F.zeroifnull("__lift"))
            ).drop("__lift")
        return df.drop("__group")


def _compute_group_lifts(counts_df: DataFrame, overall_rate: float) -> DataFrame:
    smoothed_changes = F.sum("changes") + SMOOTHING_ROWS * overall_rate
    lift = F.log(
        smoothed_changes / (F.sum("rows") + SMOOTHING_ROWS - smoothed_changes)
    ) - math.log(overall_rate / (1 - overall_rate))
    return (
        counts_df.withColumn("__group", F.explode("groups"))
        .groupBy("__group")
        .agg(lift.alias("__lift"))
    )
