"""Approximate and predictive queries. They have no SQL equivalent, so tests check error bounds instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.models.propensity import ChangePropensity
from snapdiff.models.rekey import match_reissued_keys
from snapdiff.models.unusual import UpdateProfile
from snapdiff.operators import sketches
from snapdiff.operators.quantiles import delta_quantiles
from snapdiff.plans import staff
from snapdiff.plans.staff import EMPLOYEE_KEY
from snapdiff.sources.inline import empty_table
from snapdiff.sources.scratch import new_scratch_path
from snapdiff.sources.versioned import VersionedTable

# Numeric employee measures, and the column groups that identify a person.
AMOUNTS = ["salary", "bonus", "age", "years_exp", "team_size", "rating"]
IDENTIFIERS = [["first_name", "last_name"], ["email"]]


def sampled_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of IDs per change type from a 10% sample, as a dry run."""
    return sketches.sampled_change_counts(
        *staff.snapshots(spark, data_dir), EMPLOYEE_KEY, one_in=10
    )


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary change quantiles per department to help detect a faulty bulk update."""
    prev, curr = staff.snapshots(spark, data_dir)
    return delta_quantiles(
        prev,
        curr,
        EMPLOYEE_KEY,
        amount="salary",
        by="dept",
        percents=[1, 25, 50, 75, 99],
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IDs account for at least 0.2% of the feed records."""
    return sketches.heavy_keys(staff.feed(spark, data_dir), "emp_id", share=0.002)


def approx_insert_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the previous IDs and use only the filter to find current IDs that are definitely new."""
    prev, curr = staff.snapshots(spark, data_dir)
    filter_table = VersionedTable(spark, new_scratch_path(spark, "key-filter"))
    bloom_filter, num_words = sketches.build_bloom_filter(prev, EMPLOYEE_KEY)
    filter_table.overwrite(bloom_filter, words=num_words)
    return sketches.probe_bloom_filter(
        curr, EMPLOYEE_KEY, filter_table.read(), filter_table.notes["words"]
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each roster snapshot and estimate pairwise overlap from the sketches."""
    sketch_table = VersionedTable(spark, new_scratch_path(spark, "sketches"))
    sketch_table.overwrite(
        sketches.snapshot_sketches(
            staff.table(spark, data_dir, "roster_snapshots"), EMPLOYEE_KEY
        )
    )
    return sketches.snapshot_overlaps(sketch_table.read())


def change_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the second-latest roster snapshot, returning change probabilities and actual outcomes."""
    roster = staff.read_roster(spark, data_dir)
    if len(roster.dates) < 3:
        return empty_table(spark, "emp_id bigint, changed boolean, probability double")
    model = ChangePropensity(
        new_scratch_path(spark, "propensity"),
        categories=["terms", "status"],
        amounts=["salary"],
    )
    model.train(roster.only(roster.dates[:-1]))
    return model.score(roster, roster.dates[-2])


def unusual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employee updates by how anomalous they are relative to the feed, for review before they are applied."""
    prev, curr = staff.snapshots(spark, data_dir)
    return UpdateProfile.learn(
        prev, staff.feed(spark, data_dir), EMPLOYEE_KEY, AMOUNTS
    ).rank(prev, curr)


def rekey_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deleted and inserted IDs that likely belong to the same person, even if the name and email changed."""
    return match_reissued_keys(*staff.snapshots(spark, data_dir), "emp_id", IDENTIFIERS)
