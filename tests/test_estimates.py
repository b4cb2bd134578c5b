"""Tests comparing sketches, samples and checksums with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from snapdiff.operators import sketches
from snapdiff.operators.quantiles import weighted_quantiles
from snapdiff.plans import diagnostics, estimates
from snapdiff.session import BROADCAST_BYTES
from snapdiff.sources.scratch import materialize
from tests.helpers import (
    to_multiset,
    run_duckdb_query,
    get_physical_plan,
    override_conf,
)


@pytest.fixture(params=["extracts", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb_query(data_dir, sql).to_pylist()]


def test_range_checksums_flag_exactly_the_changed_ranges(spark, data_dir):
    ranges = defaultdict(lambda: {"prev": Counter(), "curr": Counter()})
    for emp_id, entitlement, side in run_exact_query(data_dir, "FROM access_grants"):
        ranges[None if emp_id is None else emp_id // 16][side][emp_id, entitlement] += 1
    expected = [
        (range_no, r["prev"].total(), r["curr"].total(), r["prev"] != r["curr"])
        for range_no, r in ranges.items()
    ]
    checksums_df = diagnostics.range_checksums(spark, data_dir)
    assert to_multiset(
        checksums_df.select("range_no", "prev_rows", "curr_rows", "differs")
    ) == to_multiset(expected)
    assert all(
        (row.prev_checksum != row.curr_checksum) == row.differs
        for row in checksums_df.collect()
    )


def test_ten_percent_key_sample_estimates_change_counts(spark):
    prev_df = spark.range(40_000).selectExpr("id", "0 AS v")
    curr_df = spark.range(3000, 45_000).selectExpr("id", "int(id % 4 = 0) AS v")
    expected = {"I": 5000, "D": 3000, "U": 9250, "NC": 27_750}
    estimated = sketches.sampled_change_counts(
        prev_df, curr_df, ["id"], one_in=10
    ).collect()
    assert {row.cdc_flag for row in estimated} == set(expected)
    for flag, sampled, estimate in estimated:
        assert estimate == 10 * sampled and abs(
            estimate - expected[flag]
        ) <= 12 * math.sqrt(expected[flag])
    zero_counts_df = sketches.sampled_change_counts(
        prev_df.limit(0), curr_df.limit(0), ["id"], one_in=10
    )
    assert to_multiset(zero_counts_df) == to_multiset((flag, 0, 0) for flag in expected)


def test_sampled_change_rate_handles_dirty_ids_and_is_deterministic(spark, data_dir):
    prev, curr = defaultdict(set), defaultdict(set)
    for rows_by_id, table_name in ((prev, "employees_prev"), (curr, "employees_curr")):
        for row in run_exact_query(
            data_dir, f"FROM {table_name} WHERE emp_id IS NOT NULL"
        ):
            rows_by_id[row[0]].add(repr(row))
    flags = {
        key: "I" if not prev[key] else "D" if not curr[key] else "U"
        for key in [*prev, *curr]
    }
    flags |= {key: "NC" for key in flags if prev[key] == curr[key]}
    expected = Counter(flags.values())
    estimated = estimates.sampled_change_rate(spark, data_dir).collect()
    assert sorted(row.cdc_flag for row in estimated) == ["D", "I", "NC", "U"]
    for flag, sampled, estimate in estimated:
        assert estimate == 10 * sampled and abs(
            estimate - expected[flag]
        ) <= 30 + 15 * math.sqrt(expected[flag])
    assert to_multiset(estimates.sampled_change_rate(spark, data_dir)) == to_multiset(
        estimated
    )


@pytest.mark.parametrize(("broadcast_bytes", "exchanges"), [("1000000", 1), ("1", 2)])
def test_bloom_filter_probe_shuffles_current_keys_once(
    spark, as_if_large, broadcast_bytes, exchanges
):
    bloom_df, num_words = sketches.build_bloom_filter(spark.range(1000), ["id"])
    curr_df = spark.range(6000).selectExpr("id % 2000 AS id")
    with override_conf(spark, {BROADCAST_BYTES: broadcast_bytes}):
        probed_df = sketches.probe_bloom_filter(
            curr_df, ["id"], materialize(bloom_df), num_words
        )
    assert get_physical_plan(probed_df).count("Exchange hashpartitioning") == exchanges
    new_key_flags = [surely_new for _, surely_new in sorted(probed_df.collect())]
    assert (
        len(new_key_flags) == 2000
        and not any(new_key_flags[:1000])
        and sum(new_key_flags) > 970
    )


def test_snapshot_overlaps_include_pairs_across_date_buckets(spark):
    dates_df = spark.range(40).selectExpr(
        "date_add(DATE '2025-01-01', int(id)) AS snapshot_date", "id AS first"
    )
    snapshots_df = dates_df.selectExpr(
        "snapshot_date", "explode(sequence(first, first + 49)) AS k"
    )
    overlaps = sketches.snapshot_overlaps(
        materialize(sketches.snapshot_sketches(snapshots_df, ["k"]))
    ).collect()
    assert len(overlaps) == len({row[:2] for row in overlaps}) == 40 * 39 // 2
    assert all(
        row.shared_ids == 50 - (row.newer_date - row.older_date).days
        for row in overlaps
    )


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    total = 600_000
    exact_counts = {-1: 200_000, -2: 1200, -3: 599}
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 IN (1, 2, 4) THEN -2 WHEN id < 902 THEN -3 ELSE id END AS k"
    df = (
        spark.range(total, numPartitions=5)
        .selectExpr(key_expr)
        .union(spark.sql("SELECT bigint(NULL)"))
    )
    heavy_hitters = sketches.heavy_keys(df, "k", share=0.002).collect()
    assert {(row.k, row.total_rows) for row in heavy_hitters} == {
        (-1, total),
        (-2, total),
    }
    assert all(
        abs(row.estimated_rows - exact_counts[row.k]) <= total * 0.0005
        for row in heavy_hitters
    )


def test_approx_hot_keys_detects_shared_account(spark, data_dir):
    counts = dict(
        run_exact_query(
            data_dir,
            "SELECT emp_id, count(*) FROM employee_feed WHERE emp_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    hot_keys = {
        row.emp_id for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= hot_keys
    assert all(counts[key] >= 0.001 * total for key in hot_keys)


def test_delta_quantile_rank_error_is_within_one_percent(
    spark, data_dir, at_either_size
):
    deltas = dict(
        run_exact_query(
            data_dir,
            """SELECT c.dept, list_sort(list(c.salary - p.salary))
            FROM employees_curr c JOIN employees_prev p USING (emp_id) WHERE c.salary <> p.salary GROUP BY 1""",
        )
    )
    rows = estimates.approx_delta_quantiles(spark, data_dir).collect()
    assert Counter(row.dept for row in rows) == dict.fromkeys(deltas, 5)
    for dept, pct, count, delta in rows:
        min_rank = bisect_left(deltas[dept], delta) + 1
        max_rank = bisect_right(deltas[dept], delta)
        tolerance = 1 + count / 100
        assert (
            count == len(deltas[dept])
            and min_rank <= max_rank
            and min_rank - tolerance <= pct * count / 100 <= max_rank + tolerance
        )


def test_weighted_quantiles_handle_skewed_weights(spark):
    df = spark.range(50_000).selectExpr(
        "'g' AS group", "id AS value", "IF(id = 40000, 50001L, 1L) AS weight"
    )
    actual = {
        row.pct: (row.total, row.value)
        for row in weighted_quantiles(df, [10, 50, 95]).collect()
    }
    expected = {10: 10_000, 50: 40_000, 95: 45_000}
    assert actual == {
        pct: (100_000, pytest.approx(value, abs=600)) for pct, value in expected.items()
    }


def test_insert_screen_never_flags_existing_key_as_new(spark, data_dir):
    prev_keys = {
        key for (key,) in run_exact_query(data_dir, "SELECT emp_id FROM employees_prev")
    }
    curr_keys = {
        key for (key,) in run_exact_query(data_dir, "SELECT emp_id FROM employees_curr")
    } - {None}
    screened = estimates.approx_insert_screen(spark, data_dir).collect()
    surely_new = {row.emp_id for row in screened if row.surely_new}
    assert sorted(row.emp_id for row in screened) == sorted(curr_keys)
    assert surely_new <= curr_keys - prev_keys and len(
        curr_keys - prev_keys - surely_new
    ) <= 2 + 0.02 * len(curr_keys - prev_keys)


@pytest.mark.parametrize("known", [0, 50_000])
def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, known):
    bloom_df, num_words = sketches.build_bloom_filter(
        spark.range(known).selectExpr("int(id) AS id"), ["id"]
    )
    probed_df = sketches.probe_bloom_filter(
        spark.range(100_000), ["id"], bloom_df, num_words
    )
    false_negatives, positives = probed_df.selectExpr(
        f"count_if(surely_new AND id < {known})", "count_if(NOT surely_new)"
    ).first()
    assert (
        8 * num_words <= 8 + 2.5 * known
        and false_negatives == 0
        and positives - known <= 0.01 * (100_000 - known)
    )


def test_overlaps_use_bounded_sketches_and_are_independent_of_partitioning(spark):
    def compute_overlaps(num_partitions: int) -> list:
        prev_df = spark.range(0, 100_000, 1, num_partitions).selectExpr(
            "id", "0 AS v", "DATE '2025-01-01' AS snapshot_date"
        )
        curr_df = spark.range(30_000, 120_000, 1, num_partitions).selectExpr(
            "id", "int(id % 2)", "DATE '2025-02-01'"
        )
        sketches_df = materialize(
            sketches.snapshot_sketches(prev_df.union(curr_df).union(curr_df), ["id"])
        )
        assert sketches_df.selectExpr("max(length(row_sketch))").first()[0] < 140_000
        return sketches.snapshot_overlaps(sketches_df).collect()

    (overlap,) = compute_overlaps(1)
    assert overlap[:2] == (date(2025, 1, 1), date(2025, 2, 1))
    assert overlap[2:] == pytest.approx((120_000, 70_000, 35_000), abs=3600)
    assert compute_overlaps(7) == [overlap]


def test_overlaps_of_small_snapshots_are_exact(spark, data_dir):
    rows = defaultdict(set)
    for emp_id, day, *values in run_exact_query(data_dir, "FROM roster_snapshots"):
        rows[day].add((emp_id, *values))
    ids = {day: {row[0] for row in rows[day]} for day in rows}
    date_pairs = [(a, b) for a in rows for b in rows if a < b]
    expected = [
        (a, b, len(ids[a] | ids[b]), len(ids[a] & ids[b]), len(rows[a] & rows[b]))
        for a, b in date_pairs
    ]
    assert to_multiset(
        estimates.approx_snapshot_overlap(spark, data_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [
        diagnostics.range_checksums,
        estimates.approx_delta_quantiles,
        estimates.approx_hot_keys,
        estimates.approx_insert_screen,
        estimates.approx_snapshot_overlap,
        estimates.change_propensity,
        estimates.rekey_match_model,
        estimates.unusual_updates,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
