"""Tests for scans, shuffles and broadcasts in the physical plans for large tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from snapdiff import Comparison
from snapdiff.operators import hierarchy
from snapdiff.operators.history import history_from_feed
from snapdiff.plans import audits, diagnostics, feeds, staff
from snapdiff.session import BROADCAST_BYTES, HOT_KEY_ROWS
from snapdiff.sources.inline import empty_table
from tests.helpers import to_multiset, get_physical_plan, override_conf


@pytest.fixture
def data_dir(spark, data_root):
    with override_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield str(data_root / "sf0.001")


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    "query",
    [audits.tracked_column_changes, audits.audit_with_deletes, audits.updated_rows],
)
def test_audit_uses_one_join_and_two_scans(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("Join "), plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        2,
        2,
    )


def test_inserts_scan_only_key_columns_of_previous_snapshot(spark, data_dir):
    assert re.search(
        r"employees_prev.*ReadSchema: struct<emp_id:bigint>",
        get_physical_plan(audits.inserted_rows(spark, data_dir)),
    )


def test_deletes_scan_only_key_columns(spark, data_dir):
    assert (
        get_physical_plan(audits.deleted_keys(spark, data_dir)).count(
            "ReadSchema: struct<emp_id:bigint>"
        )
        == 2
    )


@pytest.mark.parametrize("full_snapshot", [False, True])
def test_initial_load_skips_join(spark, data_dir, full_snapshot):
    curr = staff.table(spark, data_dir, "employees_curr")
    assert "Join" not in get_physical_plan(
        Comparison(empty_table(spark, curr.schema), curr, ["emp_id"]).audit(
            full_snapshot
        )
    )


def test_small_previous_snapshot_avoids_shuffle(spark, data_dir):
    assert count_shuffles(audits.small_previous_changes(spark, data_dir)) == 0


def test_small_current_snapshot_prefilters_previous_with_broadcast_semi_join(
    spark, data_dir
):
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi",
        get_physical_plan(audits.small_current_changes(spark, data_dir)),
    )


@pytest.mark.parametrize("side", ["prev", "curr"])
def test_small_side_hint_is_ignored_above_broadcast_limit(spark, data_dir, side):
    snapshots = staff.snapshots(spark, data_dir)
    with override_conf(spark, {BROADCAST_BYTES: "1000"}):
        audit = Comparison(*snapshots, ["emp_id"], small_side=side).audit()
    assert "Broadcast" not in get_physical_plan(audit)
    assert to_multiset(audit) == to_multiset(Comparison(*snapshots, ["emp_id"]).audit())


def test_snapshots_bucketed_by_key_avoid_shuffle(spark, data_dir, tmp_path):
    for name, df in zip(
        ("bucketed_prev", "bucketed_curr"), staff.snapshots(spark, data_dir)
    ):
        df.write.bucketBy(4, "emp_id").option("path", str(tmp_path / name)).saveAsTable(
            name
        )
    with override_conf(spark, {HOT_KEY_ROWS: "0"}):
        assert (
            count_shuffles(
                Comparison(
                    spark.table("bucketed_prev"),
                    spark.table("bucketed_curr"),
                    ["emp_id"],
                ).audit()
            )
            == 0
        )


def test_cdc_flag_filter_prunes_audit_partitions(spark, data_dir):
    updates = audits.snapshot_audit_job(spark, data_dir).filter("cdc_flag = 'U'")
    assert re.search(
        r"PartitionFilters: \[[^\]]*cdc_flag#\d+ = U", get_physical_plan(updates)
    )


@pytest.mark.parametrize(
    "query", [diagnostics.cell_changes, diagnostics.nested_element_changes]
)
def test_row_matching_shuffles_each_side_once(spark, data_dir, query):
    assert count_shuffles(query(spark, data_dir)) == 2


def test_hot_key_history_plan_scans_feed_once_and_materialized_hot_rows_twice(
    spark, data_dir
):
    with override_conf(spark, {HOT_KEY_ROWS: "50"}):
        history = history_from_feed(staff.feed(spark, data_dir), ["emp_id"])
    assert (
        get_physical_plan(history).count("employee_feed"),
        get_physical_plan(history).count("FileScan"),
        count_shuffles(history),
    ) == (1, 3, 4)


def test_completed_traversals_are_not_rematerialized(spark):
    parent_expr = "IF(id BETWEEN 1 AND 63, id - 1, NULL) AS parent"
    nodes = spark.range(1064).selectExpr("'g' AS graph", "id AS node", parent_expr)
    with mock.patch.object(
        hierarchy, "materialize_and_count", wraps=hierarchy.materialize_and_count
    ) as materialize_spy:
        assert hierarchy.traverse_ancestors(nodes).selectExpr(
            "count(*)", "max(steps)"
        ).first() == (1064, 63)
    assert (
        sum(call.args[0].count() for call in materialize_spy.call_args_list)
        < 1064 + 6 * 64
    )


def test_as_of_timestamp_filter_is_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThan\(changed_at",
        get_physical_plan(feeds.state_as_of(spark, data_dir)),
    )
