"""Tests for change detection between a current table and a previous snapshot."""

from __future__ import annotations

from datetime import datetime, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from snapdiff import (
    FLAG,
    LOAD_TIME,
    Comparison,
    InvalidComparison,
    change_counts,
    schema_drift,
    split_audit,
)
from snapdiff.operators import cells, explain
from snapdiff.operators.alignment import SchemaDrift
from snapdiff.operators.validation import check_requests
from tests.helpers import to_multiset, override_conf

STOCK_SCHEMA = "sku bigint, item string, units bigint"
RANDOM_ROWS_SCHEMA = "shelf int, slot string, label string, weight double"


def random_rows(rng: Random, count: int) -> list[tuple]:
    choices = (
        [None, 1, 1, 1, 2, 3, 4],
        [None, "a", "a", "b"],
        [None, "", "x"],
        [None, 0.0, -0.0],
    )
    return [tuple(rng.choice(values) for values in choices) for _ in range(count)]


def brute_force_audit(
    prev: list[tuple], curr: list[tuple], null_safe: bool = False
) -> list[tuple]:
    """Compute the expected audit, including deletes, with a nested loop join on the first two columns."""

    def find_matches(row: tuple, candidates: list[tuple]) -> list[tuple]:
        return [
            other
            for other in candidates
            if other[:2] == row[:2] and (null_safe or None not in row[:2])
        ]

    audit = [(*row[:2], None, None, "D") for row in prev if not find_matches(row, curr)]
    for row in curr:
        audit += [
            (*row, "NC" if repr(prev_row) == repr(row) else "U")
            for prev_row in find_matches(row, prev)
        ] or [(*row, "I")]
    return audit


def test_split_returns_current_values_with_cdc_flags(table):
    prev = table(
        STOCK_SCHEMA,
        (1, "bolt", 5),
        (2, "nut", 6),
        (3, "washer", None),
        (4, "rivet", None),
        (9, "pin", 1),
    )
    curr = table(
        STOCK_SCHEMA,
        (1, "bolt", 5),
        (2, "nut", 7),
        (3, "washer", 1),
        (4, "rivet", None),
        (5, "clip", 2),
    )
    inserts, updates, unchanged = Comparison(prev, curr, ["sku"]).split()
    assert to_multiset(inserts) == to_multiset([(5, "clip", 2, "I")])
    assert to_multiset(updates) == to_multiset(
        [(2, "nut", 7, "U"), (3, "washer", 1, "U")]
    )
    assert to_multiset(unchanged) == to_multiset(
        [(1, "bolt", 5, "NC"), (4, "rivet", None, "NC")]
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"null_safe_keys": True},
        {"small_side": "prev", "digest": "sha256"},
        {"small_side": "curr", "digest": "exact"},
    ],
    ids=str,
)
def test_all_results_match_brute_force(table, at_either_size, options):
    rng = Random(len(str(options)))
    prev = random_rows(rng, 40) + [(7, "z", "x", 1.0)] * 4
    curr = random_rows(rng, 40) + [(8, "z", "x", 1.0)] * 4
    expected = brute_force_audit(prev, curr, options.get("null_safe_keys", False))
    comparison = Comparison(
        table(RANDOM_ROWS_SCHEMA, *prev),
        table(RANDOM_ROWS_SCHEMA, *curr),
        ["shelf", "slot"],
        **options,
    )
    assert to_multiset(comparison.audit(full_snapshot=True)) == to_multiset(expected)
    assert to_multiset(comparison.audit()) == to_multiset(
        row for row in expected if row[-1] != "D"
    )
    for flag, df in zip(
        ["I", "U", "NC", "D"], [*comparison.split(), comparison.deletes()]
    ):
        assert to_multiset(df) == to_multiset(
            row for row in expected if row[-1] == flag
        )


def test_label_once_assigns_one_flag_per_current_row(table, at_either_size):
    prev = table("k int, v string", (1, "a"), (1, "a"), (1, "b"), (None, "a"))
    curr = table("k int, v string", *[(1, "a")] * 3, (1, "c"), (2, "a"), (None, "a"))
    labelled_df = Comparison(prev, curr, ["k"]).label_once()
    assert to_multiset(labelled_df) == to_multiset(
        [
            *[(1, "a", "NC", 3)] * 3,
            (1, "c", "U", 3),
            (2, "a", "I", 0),
            (None, "a", "I", 0),
        ]
    )


@pytest.mark.parametrize("digest", ["xxhash", "sha256", "delimited", "exact"])
def test_key_only_table_has_no_updates(table, digest):
    comparison = Comparison(
        table("k int", (1,), (2,)), table("k int", (2,), (3,)), ["k"], digest=digest
    )
    assert to_multiset(comparison.audit()) == to_multiset([(2, "NC"), (3, "I")])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_mixed_type_keys_match_by_value_and_keep_current_type(spark, table, ansi):
    string_df = table(
        "k string, v int",
        (" 0042 ", 1),
        ("TMP-7", 1),
        ("7.0", 1),
        ("", 1),
        ("9" * 20, 1),
    )
    bigint_df = table("k bigint, v int", (42, 1), (7, 1))
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert to_multiset(
            Comparison(string_df, bigint_df, ["k"]).audit()
        ) == to_multiset([(42, 1, "NC"), (7, 1, "I")])
        assert to_multiset(
            Comparison(string_df.limit(0), bigint_df, ["k"]).audit()
        ) == to_multiset([(42, 1, "I"), (7, 1, "I")])
        assert to_multiset(
            Comparison(bigint_df, string_df, ["k"]).unchanged()
        ) == to_multiset([(" 0042 ", 1, "NC")])


def test_uncastable_key_does_not_match_null_key(table):
    prev = table("k string, v int", ("TMP-7", 1))
    curr = table("k bigint, v int", (None, 1))
    assert to_multiset(
        Comparison(prev, curr, ["k"], null_safe_keys=True).audit()
    ) == to_multiset([(None, 1, "I")])


def test_aligns_columns_by_name_and_compares_mismatched_types_as_strings(table):
    prev = table(
        "gone string, band int, hours int, k int", ("x", 4, 8, 1), ("y", 4, 8, 2)
    )
    curr = table("hours bigint, k bigint, band string", (8, 1, "4"), (8, 2, "04"))
    audit_df = Comparison(prev, curr, ("k",)).audit()
    assert audit_df.columns == ["k", "hours", "band", FLAG, LOAD_TIME]
    assert to_multiset(audit_df) == to_multiset([(1, 8, "4", "NC"), (2, 8, "04", "U")])
    retyped = {
        "hours": ("int", "bigint"),
        "k": ("int", "bigint"),
        "band": ("int", "string"),
    }
    assert schema_drift(prev, curr) == SchemaDrift(
        added=[], dropped=["gone"], retyped=retyped
    )


def test_allow_added_columns_treats_previous_values_as_null(table):
    prev = table("k int", (1,), (2,))
    curr = table("k int, note string", (1, None), (2, ""))
    comparison = Comparison(prev, curr, ["k"], allow_added_columns=True)
    assert comparison.drift.added == ["note"]
    assert to_multiset(comparison.audit()) == to_multiset(
        [(1, None, "NC"), (2, "", "U")]
    )


def test_ignored_columns_pass_through_without_triggering_updates(table):
    comparison = Comparison(
        table(STOCK_SCHEMA, (1, "bolt", 5)),
        table(STOCK_SCHEMA, (1, "bolt", 6)),
        ["sku"],
        ignore=["units"],
    )
    assert to_multiset(comparison.audit()) == to_multiset([(1, "bolt", 6, "NC")])


def test_all_results_share_one_load_timestamp(table):
    comparison = Comparison(
        table("k int, v int", (1, 1), (2, 1)),
        table("k int, v int", (1, 1), (2, 2), (3, 3)),
        ["k"],
    )
    results = [*comparison.split(), *split_audit(comparison.audit())]
    assert {df.toArrow()[LOAD_TIME][0].as_py() for df in results} == {
        comparison.load_time
    }


def test_naive_load_time_is_treated_as_utc(spark, table):
    df = table("k int", (1,))
    with override_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        audit_df = Comparison(df, df, ["k"], load_time=datetime(2025, 6, 16, 3)).audit()
        assert audit_df.toArrow()[LOAD_TIME][0].as_py() == datetime(
            2025, 6, 16, 3, tzinfo=timezone.utc
        )


def test_handles_special_column_names(table, at_either_size):
    columns = ["the.key", "a b", "x`y", "row_hash", "select"]
    schema = "a int, b int, c int, d int, e int"
    prev = table(schema, *[(1, 1, 1, 1, 1)] * 3, (2, 1, 1, 1, 1)).toDF(*columns)
    curr = table(schema, (1, 1, 2, 1, 1)).toDF(*columns)
    comparison = Comparison(prev, curr, ["the.key"])
    assert comparison.audit().columns == [*columns, FLAG, LOAD_TIME]
    assert to_multiset(comparison.audit(full_snapshot=True)) == to_multiset(
        [*[(1, 1, 2, 1, 1, "U")] * 3, (2, *[None] * 4, "D")]
    )
    assert to_multiset(
        explain.audit_with_changed_columns(comparison).select("changed_columns")
    ) == to_multiset([("x`y",)] * 3)
    assert to_multiset(cells.cell_changes(prev, curr, ["the.key"])) == to_multiset(
        [(1, "x`y", "1", "2")]
    )


def test_compares_wide_tables(spark, stored):
    wide_df = spark.range(3).selectExpr(
        "id", *(f"id + {i} AS c{i}" for i in range(300))
    )
    prev = spark.read.parquet(stored(wide_df))
    curr = prev.withColumn("c299", F.expr("IF(id = 1, -1, c299)"))
    assert to_multiset(
        Comparison(prev, curr, ["id"]).audit().select("id", FLAG)
    ) == to_multiset([(0, "NC"), (1, "U"), (2, "NC")])
    assert to_multiset(cells.cell_changes(prev, curr, ["id"])) == to_multiset(
        [(1, "c299", "300", "-1")]
    )


def test_counts_duplicates_on_both_sides_without_join_explosion(spark):
    duplicates_df = spark.range(300_000).selectExpr("1 AS k", "'same' AS v")
    curr = duplicates_df.union(spark.sql("SELECT 1, 'other'"))
    assert Comparison(duplicates_df, curr, ["k"]).updates().count() == 300_000
    assert change_counts(duplicates_df, curr, ["k"]).first() == (
        300_000,
        300_001,
        0,
        300_000,
        300_000**2,
        0,
    )


@pytest.fixture
def unreadable(spark):
    """Return a DataFrame with columns k and v that raises as soon as a row is read."""
    return spark.range(1).selectExpr(
        "int(raise_error('a row was read')) AS k", "1 AS v"
    )


@pytest.mark.parametrize(
    ("request_from", "reason", "wording"),
    [
        (lambda df: ("rows", df, []), "prev_not_table", "DataFrame"),
        (lambda df: (df, None, ["k"]), "curr_not_table", "DataFrame"),
        (lambda df: (df, df, []), "no_keys", "non-empty"),
        (lambda df: (df, df, "k"), "no_keys", "non-empty"),
        (lambda df: (df, df, ["K"]), "key_not_in_prev", "missing key columns"),
        (
            lambda df: (df, df.drop("v"), ["k", "v"]),
            "key_not_in_curr",
            "missing key columns",
        ),
        (lambda df: (df, df, ["k", "k"]), "repeated_key", "twice"),
        (lambda df: (df.drop("v"), df, ["k"]), "column_not_in_prev", "lacks columns"),
        (lambda df: (*[df.toDF("k", FLAG)] * 2, ["k"]), "reserved_column", FLAG),
    ],
)
def test_rejects_invalid_requests_before_reading_rows(
    unreadable, request_from, reason, wording
):
    with pytest.raises(ValueError, match=wording) as exc_info:
        Comparison(*request_from(unreadable))
    assert (
        isinstance(exc_info.value, InvalidComparison)
        and exc_info.value.reason == reason
    )


@pytest.mark.parametrize(
    "options",
    [{"ignore": ["w"]}, {"ignore": ["k"]}, {"small_side": "both"}, {"digest": "md5"}],
)
def test_rejects_invalid_options(unreadable, options):
    with pytest.raises(ValueError):
        Comparison(unreadable, unreadable, ["k"], **options)


def test_check_requests_validates_without_executing(spark, unreadable):
    result_df = check_requests(
        spark,
        [(unreadable, unreadable, ["x", "k", "y"]), (unreadable, unreadable, ["k"])],
    )
    assert to_multiset(result_df.drop("message")) == to_multiset(
        [(1, "key_not_in_prev", "x,y"), (2, "ok", None)]
    )
