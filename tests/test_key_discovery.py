"""Tests for candidate key ranking."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from snapdiff.operators.key_discovery import LONG_TEXT_BYTES, rank_candidate_keys
from snapdiff.session import HOT_KEY_ROWS, TASK_ROWS
from tests.helpers import to_multiset, override_conf

NAN = float("nan")


def test_shared_columns_and_column_pairs_are_profiled_by_value(table):
    prev_df = table(
        "x double, id int, gone int",
        (0.0, 1, 1),
        (-0.0, 1, 1),
        (NAN, 2, 1),
        (5.0, 2, 1),
        (5.0, None, 1),
    )
    curr_df = table("id bigint, x double", (1, -0.0), (2, NAN), (2, 5.0), (3, None))
    assert to_multiset(rank_candidate_keys(prev_df, curr_df)) == to_multiset(
        [("id,x", 2, 0, 3, 1), ("x", 1, 2, 2, 2), ("id", 1, 4, 1, 3)]
    )


def test_rows_differing_only_in_unshared_column_are_not_deduplicated(table):
    prev_df = table("id int, gone int", (1, 1), (1, 2), (2, 1), (2, 1))
    curr_df = table("id int", (1,), (2,))
    assert to_multiset(rank_candidate_keys(prev_df, curr_df)) == to_multiset(
        [("id", 0, 2, 1, 1)]
    )


def test_ties_are_broken_by_column_count_then_name(table):
    df = table("b string, `a.z` string", ("", ""))
    ranks = {
        row.key_columns: row.key_rank for row in rank_candidate_keys(df, df).collect()
    }
    assert ranks == {"a.z": 1, "b": 2, "b,a.z": 3}


def test_rejects_tables_without_shared_columns(table):
    with pytest.raises(ValueError, match="no column in common"):
        rank_candidate_keys(table("a int"), table("b int"))


def brute_force_key_counts(column_names, prev_rows, curr_rows):
    for key_indices in (
        *combinations(range(len(column_names)), 1),
        *combinations(range(len(column_names)), 2),
    ):
        keys_by_side = [
            [tuple(row[i] for i in key_indices) for row in set(rows)]
            for rows in (prev_rows, curr_rows)
        ]
        prev_counts, curr_counts = (
            Counter(key for key in side if None not in key) for side in keys_by_side
        )
        yield (
            ",".join(column_names[i] for i in key_indices),
            sum(None in key for side in keys_by_side for key in side),
            sum(
                count
                for side in (prev_counts, curr_counts)
                for count in side.values()
                if count > 1
            ),
            sum(prev_counts[key] == curr_counts[key] == 1 for key in prev_counts),
        )


@pytest.mark.parametrize("hot_key_rows", ["0", "3", "40"])
def test_counts_with_nulls_duplicates_and_long_strings_are_independent_of_hot_key_threshold(
    spark, table, hot_key_rows
):
    choose = random.Random(0).choice
    long_text = "x" * LONG_TEXT_BYTES
    choices = (
        [None, *[7] * 10, *range(40)],
        [None, "", "a", "A", "a ", long_text, f"{long_text}1", f"{long_text}2"],
        [None, 0.0, -0.0, NAN, 1.5, 7.0],
        [None, *range(20)],
    )
    rows = [tuple(map(choose, choices)) for _ in range(120)] + [(None,) * 4]
    prev_rows = rows[:80] + rows[:10] + rows[-1:]
    curr_rows = rows[40:] + rows[-5:]
    schema = "id int, name string, x double, n int"
    with override_conf(spark, {HOT_KEY_ROWS: hot_key_rows, TASK_ROWS: "100"}):
        ranked_df = rank_candidate_keys(
            table(schema, *prev_rows), table(schema, *curr_rows)
        )
        assert to_multiset(ranked_df.drop("key_rank")) == to_multiset(
            brute_force_key_counts(["id", "name", "x", "n"], prev_rows, curr_rows)
        )


def test_nested_values_and_collated_strings_are_compared_exactly(spark):
    def create_df(*row_exprs):
        df = spark.sql(" UNION ALL ".join(f"SELECT {row}" for row in row_exprs)).toDF(
            "m", "a", "s"
        )
        return df.selectExpr("m", "a", "s COLLATE UTF8_LCASE AS s")

    prev_df = create_df("map(1, 2, 3, 4), array(0D), 'a'", "map(1, 2), array(-0D), 'A'")
    curr_df = create_df("map(3, 4, 1, 2), array(0D), 'a'", "map(1, 2), array(-0D), 'A'")
    assert to_multiset(
        rank_candidate_keys(prev_df, curr_df).drop("key_columns", "key_rank")
    ) == to_multiset([(0, 0, 2)] * 6)


def test_empty_tables_contribute_zero_counts(table):
    empty_df = table("id int")
    assert to_multiset(rank_candidate_keys(empty_df, empty_df)) == to_multiset(
        [("id", 0, 0, 0, 1)]
    )
    assert to_multiset(
        rank_candidate_keys(empty_df, table("id int", (1,), (None,)))
    ) == to_multiset([("id", 1, 0, 0, 1)])


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by the exchanges in a physical plan."""
    shuffle_metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_rows_are_shuffled_once_per_rare_value_not_per_column_pair(spark):
    num_rows, num_unique_cols = 2000, 6
    columns = [
        *(f"id + {i} AS rare_{i}" for i in range(num_unique_cols)),
        "id % 2 AS parity",
        "'a' AS constant",
    ]
    df = spark.range(num_rows).selectExpr(columns)
    with (
        override_conf(
            spark, {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS: "100"}
        ),
        mock.patch.object(
            type(df), "collect", autospec=True, side_effect=type(df).collect
        ) as collect_spy,
    ):
        assert (
            max(row.matched_keys for row in rank_candidate_keys(df, df).collect())
            == num_rows
        )
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan()
        for call in collect_spy.call_args_list
    ]
    assert (
        num_rows * num_unique_cols
        <= sum(map(count_shuffled_rows, plans))
        < num_rows * (num_unique_cols + 1)
    )
