"""Tests for surrogate keys and materialized join views across incremental runs."""

from __future__ import annotations

from datetime import date

import pytest

from snapdiff.jobs.joined_view import JoinedView, find_changed_keys
from snapdiff.jobs.surrogates import SurrogateKeyLoader
from snapdiff.plans.stores import surrogate_key_load
from tests.helpers import to_multiset, run_duckdb_query, crash_before_publish

SNAPSHOT_SCHEMA = "k int, snapshot_date date"
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))


def get_validated_surrogate_keys(rows) -> dict:
    """Map natural keys to surrogate keys, asserting that the latter are stable and contiguous after each snapshot."""
    key_map = {}
    for snapshot_date in sorted({row[0] for row in rows}):
        for _, natural_key, surrogate_key, is_new, *_ in (
            row for row in rows if row[0] == snapshot_date
        ):
            assert is_new == (natural_key not in key_map)
            assert key_map.setdefault(natural_key, surrogate_key) == surrogate_key
        assert sorted(key_map.values()) == list(range(1, len(key_map) + 1))
    return key_map


def test_roster_surrogate_keys_are_contiguous(spark, data_root, odd_dir, empty_dir):
    for data_dir in (str(data_root / "sf0.001"), odd_dir, empty_dir):
        loaded_df = surrogate_key_load(spark, data_dir)
        assert loaded_df.dtypes[2:4] == [
            ("surrogate_key", "bigint"),
            ("is_new", "boolean"),
        ]
        get_validated_surrogate_keys(loaded_df.collect())
        expected = run_duckdb_query(
            data_dir,
            "SELECT DISTINCT snapshot_date, * EXCLUDE (snapshot_date) FROM roster_snapshots",
        )
        assert to_multiset(loaded_df.drop("surrogate_key", "is_new")) == to_multiset(
            expected
        )


@pytest.mark.parametrize("stop_at", ["/key_map/", "/snapshots/"])
def test_surrogate_keys_are_stable_across_incremental_loads_and_retries(
    spark, table, tmp_path, stop_at
):
    def load(*rows):
        return (
            SurrogateKeyLoader(spark, str(tmp_path), ["k"])
            .load(table(SNAPSHOT_SCHEMA, *rows))
            .collect()
        )

    initial_key_map = get_validated_surrogate_keys(load((5, JAN), (6, JAN), (6, JAN)))
    incremental_rows = [(5, FEB), (1, FEB), (6, APR), (0, APR)]
    with crash_before_publish(stop_at):
        load(*incremental_rows)
    rows = load(*incremental_rows)
    assert len(rows) == 6 and get_validated_surrogate_keys(rows) == initial_key_map | {
        1: 3,
        0: 4,
    }
    for invalid_row, expected_error in [
        ((7, MAR), "is offered after"),
        ((None, date(2025, 5, 1)), "null key"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            load(invalid_row)
    assert sorted(load((5, JAN), *incremental_rows)) == sorted(rows)


def test_refreshed_view_matches_join_of_current_tables(
    spark, table, tmp_path, at_either_size
):
    unchanged_rows = [(1, "a"), (2, "a"), (3, "a"), (None, "a")]
    jobs = table("k int, job string", *unchanged_rows, (4, "a")), table(
        "k int, job string", *unchanged_rows, (4, "b"), (None, "a")
    )
    pay = (
        table("k int, pay int", (1, 10), (2, 10), (3, 10), (4, 10), (None, 10)),
        table("k int, pay int", (1, 10), (2, 10), (2, 10), (4, 20), (5, 10)),
    )
    view = JoinedView(spark, str(tmp_path), ["k"])
    view.build(jobs[0], pay[0])

    def refresh(run_id):
        return to_multiset(
            view.refresh(find_changed_keys([jobs, pay], ["k"]), jobs[1], pay[1], run_id)
        )

    with crash_before_publish(str(tmp_path)):
        refresh("monday")
    expected_changes = [
        (2, "a", 10, True, 1, 2),
        (3, "a", 10, True, 1, 0),
        (3, "a", None, False, 0, 1),
        (4, "a", 10, True, 1, 0),
        (4, "b", 20, True, 0, 1),
        (None, "a", None, False, 1, 2),
    ]
    assert refresh("monday") == refresh("monday") == to_multiset(expected_changes)
    assert not refresh("tuesday")
    assert to_multiset(view.read()) == to_multiset(
        [
            (1, "a", 10, True),
            *(row[:4] for row in expected_changes for _ in range(row[5])),
        ]
    )


def test_view_rejects_non_key_column_present_in_both_tables(spark, table, tmp_path):
    with pytest.raises(ValueError, match="twice"):
        JoinedView(spark, str(tmp_path), ["k"]).build(
            table("k int, v int"), table("k int, v int")
        )
