"""Tests that skew handling redistributes hot keys without changing results."""

from __future__ import annotations

from random import Random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapdiff import Comparison
from snapdiff.operators import comparison, skew
from snapdiff.operators.sizing import has_deterministic_order, is_small
from snapdiff.operators.skew import (
    NO_KEY,
    balanced_join,
    find_hot_keys,
    find_hot_pairs,
    lookup_join,
)
from snapdiff.operators.timeline import (
    NextValue,
    MinAfter,
    LastNonNullBefore,
    SumBefore,
    Timeline,
)
from snapdiff.session import HOT_KEY_ROWS, TASK_ROWS
from tests.helpers import to_multiset, get_physical_plan, override_conf

NUM_ROWS = 48_000


@pytest.fixture
def on_a_cluster(spark):
    """Use 16 shuffle partitions, with AQE disabled so Spark cannot coalesce or split them."""
    cluster_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS: "1000",
    }
    with override_conf(spark, cluster_conf):
        yield


def make_skewed_df(spark, hot_key: str = "-1"):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS k", "id AS v"
    )


def make_uniform_df(spark):
    return spark.range(-1, NUM_ROWS).selectExpr("id AS k", "id AS v")


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_approximate_row_counts(spark, on_a_cluster):
    (estimate,) = find_hot_keys(make_skewed_df(spark), ["k"]).values()
    assert estimate == pytest.approx(NUM_ROWS / 3, rel=0.2)
    assert find_hot_keys(make_skewed_df(spark, "NULL"), ["k"]).keys() == {NO_KEY}
    assert find_hot_keys(make_uniform_df(spark), ["k"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_balanced_join_matches_standard_join(table, as_if_large, how):
    # Cover keys that are hot on the left, on the right or on both sides, and hot keys with no match on the other side.
    left_keys = [1] * 9 + [2] + [3] * 5 + [4] * 5 + [6]
    right_keys = [1] + [2] * 9 + [3] * 7 + [5] * 5 + [6, 7]
    left = table(
        "k int, a int", *((key, n) for n, key in enumerate(left_keys + [None] * 4))
    )
    right = table(
        "k int, b int", *((key, n) for n, key in enumerate(right_keys + [None] * 6))
    )
    assert len(find_hot_pairs(left, right, ["k"])) == 6
    assert to_multiset(balanced_join(left, right, ["k"], how)) == to_multiset(
        left.join(right, "k", how)
    )


def test_incorrect_hot_key_estimates_do_not_affect_join_result(table, as_if_large):
    left = table("k int, a int", *[(1, 1)] * 3, (3, 3))
    right = table("k int, b int", *[(2, 2)] * 3, (3, 3))
    swapped_estimates = find_hot_pairs(right, left, ["k"])
    assert to_multiset(
        balanced_join(left, right, ["k"], "full", swapped_estimates)
    ) == to_multiset(left.join(right, "k", "full"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_lookup_join_matches_standard_join(table, as_if_large, how, key_type):
    df = table(
        "k int, a int",
        *((key, n) for n, key in enumerate([1] * 5 + [2] * 5 + [None] * 5 + [3, 4])),
    )
    lookup_df = table(f"k {key_type}, b int", (1, 1), (3, 3), (5, 5), (None, 0))
    assert to_multiset(lookup_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_audit_distributes_hot_key_across_partitions(spark, on_a_cluster, hot_key):
    assert (
        get_max_partition_share(
            make_skewed_df(spark, hot_key).join(
                make_uniform_df(spark).drop("v"), "k", "left"
            )
        )
        > 1 / 3
    )
    assert (
        get_max_partition_share(
            Comparison(
                make_uniform_df(spark), make_skewed_df(spark, hot_key), ["k"]
            ).audit()
        )
        < 0.15
    )
    assert (
        get_max_partition_share(
            Comparison(
                make_skewed_df(spark, hot_key), make_uniform_df(spark), ["k"]
            ).audit(full_snapshot=True)
        )
        < 0.15
    )


@pytest.mark.parametrize("broadcasts", ["-1", "10m"])
@pytest.mark.parametrize("value", ["id", "0L"])
def test_key_with_few_rows_but_high_join_fanout_is_distributed(
    spark, broadcasts, value
):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "IF(id < 3000, -1, id) AS k", f"{value} AS v"
    )
    with override_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": broadcasts,
        },
    ):
        sizes = get_partition_sizes(Comparison(df, df, ["k"]).audit())
    assert sum(sizes) == 3000 * 3000 + 17_000 and max(sizes) < 0.15 * sum(sizes)


@pytest.mark.parametrize(
    ("full_snapshot", "small_side"), [(True, None), (False, None), (False, "prev")]
)
def test_hot_key_in_highly_compressed_file_is_distributed_not_broadcast(
    spark, stored, full_snapshot, small_side
):
    duplicates_df = spark.read.parquet(
        stored(spark.range(6_000_000, numPartitions=1).selectExpr("7L AS k", "0L AS v"))
    )
    with override_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert is_small(duplicates_df)
        audit = Comparison(
            duplicates_df, make_uniform_df(spark), ["k"], small_side=small_side
        ).audit(full_snapshot)
        sizes = get_partition_sizes(audit)
    assert (
        "SortMergeJoin" in get_physical_plan(audit)
        and sum(sizes) == 6_000_000 + NUM_ROWS
        and max(sizes) < 0.15 * sum(sizes)
    )


def test_find_hot_keys_detects_all_keys_that_skew_a_partition(spark, on_a_cluster):
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS k")
    with override_conf(
        spark, {"spark.sql.shuffle.partitions": "2000", HOT_KEY_ROWS: "30"}
    ):
        assert len(find_hot_keys(df, ["k"])) == 1500


def test_null_keys_are_distributed_when_hot_on_both_sides(spark, on_a_cluster):
    curr = make_skewed_df(spark, "NULL")
    assert (
        get_max_partition_share(
            Comparison(curr.union(curr), curr, ["k"]).audit(full_snapshot=True)
        )
        < 0.15
    )


def test_unchanged_avoids_row_replication_when_key_is_hot_on_both_sides(
    spark, on_a_cluster
):
    unchanged = Comparison(
        make_skewed_df(spark), make_skewed_df(spark), ["k"]
    ).unchanged()
    assert "explode" not in get_physical_plan(unchanged)
    assert unchanged.count() == NUM_ROWS and get_max_partition_share(unchanged) < 0.15


def test_updates_distribute_hot_key_duplicates_without_replicating_them(
    spark, on_a_cluster
):
    duplicates_df = spark.range(10 * NUM_ROWS, numPartitions=32).selectExpr(
        "id DIV 1000000000 AS k", "'same' AS v"
    )
    curr = duplicates_df.sample(0.5, seed=1).union(spark.sql("SELECT 0L, 'other'"))
    with mock.patch.object(
        comparison, "balanced_join", wraps=balanced_join
    ) as join_spy:
        updates = Comparison(duplicates_df, curr, ["k"]).updates()
    left, right = join_spy.call_args.args[:2]
    assert find_hot_keys(left, ["k"]) and right.count() == 1
    assert updates.count() == 10 * NUM_ROWS and get_max_partition_share(updates) < 0.2


def test_lookup_sort_and_repartition_distribute_hot_key(spark, on_a_cluster):
    assert (
        get_max_partition_share(
            lookup_join(make_skewed_df(spark), make_uniform_df(spark).drop("v"), ["k"])
        )
        < 0.15
    )
    assert (
        get_max_partition_share(skew.balanced_sort(make_skewed_df(spark), ["k"])) < 0.15
    )
    assert (
        get_max_partition_share(skew.balanced_repartition(make_skewed_df(spark), ["k"]))
        < 0.15
    )


def test_partition_assignment_is_stable_when_task_retry_reorders_rows(
    spark, on_a_cluster
):
    def get_partition_assignments(df):
        return to_multiset(
            lookup_join(df, make_uniform_df(spark).drop("v"), ["k"]).select(
                "v", F.spark_partition_id()
            )
        )

    def make_sorted_df(sort_expr):
        numbered_df = (
            make_skewed_df(spark)
            .sortWithinPartitions(sort_expr)
            .withColumn("n", F.monotonically_increasing_id())
        )
        return numbered_df.filter("n >= 0").drop("n")

    assert get_partition_assignments(
        make_sorted_df(F.hash("v"))
    ) == get_partition_assignments(make_sorted_df(F.desc("v")))


def test_only_narrow_transformations_of_file_scans_have_deterministic_order(
    spark, stored
):
    df = spark.read.parquet(stored(make_uniform_df(spark)))
    assert has_deterministic_order(df.filter("k > 5").select("v").union(df.select("k")))
    assert not any(
        map(
            has_deterministic_order,
            [df.repartition(3), df.distinct(), df.join(df, "k"), df.limit(5)],
        )
    )


def test_timeline_distributes_hot_key_with_identical_timestamps(spark, on_a_cluster):
    timeline = Timeline(
        make_skewed_df(spark).withColumn("at", F.lit(0)), ["k"], ["at", "v"]
    )
    df = timeline.with_columns(before=LastNonNullBefore(F.col("v"))).rows
    assert get_max_partition_share(df) < 0.15
    assert df.filter("k = -1 AND NOT before <=> nullif(v - 3, -3)").isEmpty()


@pytest.mark.parametrize("count", [8_000, 32_000])
@pytest.mark.parametrize("key", ["id DIV 5", "id DIV 1000000"], ids=["ordinary", "hot"])
def test_timeline_partition_size_stays_bounded_as_input_grows(spark, key, count):
    source = spark.range(count).selectExpr(f"{key} AS k", "id AS v")
    with override_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS: "1000",
            TASK_ROWS: "1000",
        },
    ):
        sizes = get_partition_sizes(
            Timeline(source, ["k"], ["v"])
            .with_columns(before=LastNonNullBefore(F.col("v")))
            .rows.dropna()
        )
    assert sum(sizes) == count - source.select("k").distinct().count()
    assert max(sizes) < 3000


@pytest.mark.parametrize("copies", [1, 3])
def test_timeline_matches_standard_window_functions(table, at_either_size, copies):
    rng = Random(copies)
    keys = [
        rng.choice(["hot"] * 6 + ["warm"] * 2 + [None, f"cold{n}"]) for n in range(150)
    ]
    distinct_rows = [
        (key, rng.randint(0, 9), n, rng.choice([None, None, n % 17]))
        for n, key in enumerate(keys)
    ]
    df = table("k string, at int, id int, v int", *distinct_rows * copies)
    value = F.col("v")
    timeline = Timeline(df, ["k"], ["at", "id"])
    actual = timeline.with_columns(
        last=LastNonNullBefore(value),
        next=NextValue(F.col("id")),
        sum=SumBefore(value),
        least=MinAfter(value),
    ).rows
    window = Window.partitionBy("k").orderBy("at", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = [
        F.last(value, True).over(preceding),
        F.lead("id").over(window),
        F.sum(value).over(preceding),
    ]
    expected = (
        df.distinct()
        .filter("k IS NOT NULL")
        .select("id", *window_exprs, F.min(value).over(following))
    )
    assert to_multiset(
        actual.select("id", "last", "next", "sum", "least")
    ) == to_multiset(expected)
