"""Tests for hierarchy and clustering operators, using plain Python traversals as a reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import zip_longest
from random import Random
from unittest import mock

import pytest

from snapdiff.operators import hierarchy, identity
from snapdiff.operators.hierarchy import chain_changes, descendant_changes
from tests.helpers import to_multiset

EDGE_SCHEMA = "id bigint, boss bigint"


def get_reporting_chain(manager_by_id: dict, start_id: int) -> list[int]:
    chain, manager = [], manager_by_id[start_id]
    while manager in manager_by_id and manager != start_id and manager not in chain:
        chain.append(manager)
        manager = manager_by_id[manager]
    return chain


def generate_hierarchies(shape: str) -> tuple[dict, dict]:
    """Return previous and current versions of a hierarchy, each mapping shuffled ids to manager ids."""
    rng = Random(shape)
    ids = rng.sample(range(1000), 150)
    if shape == "tangle":
        prev = {
            node: rng.choice([*ids[max(i - 4, 0) : i + 3], -1, None])
            for i, node in enumerate(ids)
        }
    else:
        prev = dict(
            zip(ids, [ids[36] if shape == "long loop with a long tail" else None, *ids])
        )
    curr = prev | {
        node: rng.choice(ids[:60]) for node in [*rng.sample(ids[70:], 6), 1000, 1001]
    }
    del curr[ids[140]]
    return prev, curr


HIERARCHY_SHAPES = ["long line", "long loop with a long tail", "tangle"]


@pytest.mark.parametrize("shape", HIERARCHY_SHAPES)
def test_chain_changes_match_reference_traversal(table, shape):
    prev, curr = generate_hierarchies(shape)
    expected = []
    for node in prev.keys() & curr.keys():
        old, new = get_reporting_chain(prev, node), get_reporting_chain(curr, node)
        if old != new:
            first_diff_level = next(
                level for level, (a, b) in enumerate(zip_longest(old, new), 1) if a != b
            )
            expected.append(
                (
                    node,
                    len(old),
                    len(new),
                    old[-1] if old else None,
                    new[-1] if new else None,
                    first_diff_level,
                )
            )
    assert expected
    assert to_multiset(
        chain_changes(
            table(EDGE_SCHEMA, *prev.items()),
            table(EDGE_SCHEMA, *curr.items()),
            "id",
            "boss",
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("shape", HIERARCHY_SHAPES)
def test_descendant_changes_roll_up_to_all_ancestors(table, shape):
    prev, curr = generate_hierarchies(shape)
    headcounts = Counter(
        manager for node in curr for manager in get_reporting_chain(curr, node)
    )
    inserted = Counter(
        manager
        for node in curr
        if node not in prev
        for manager in get_reporting_chain(curr, node)
    )
    updated = Counter(
        manager
        for node in curr
        if prev.get(node, curr[node]) != curr[node]
        for manager in get_reporting_chain(curr, node)
    )
    actual_df = descendant_changes(
        table(EDGE_SCHEMA, *prev.items()),
        table(EDGE_SCHEMA, *curr.items()),
        "id",
        "boss",
    )
    assert to_multiset(actual_df) == to_multiset(
        (manager, headcounts[manager], inserted[manager], updated[manager])
        for manager in headcounts
    )


def test_deep_hierarchy_converges_in_logarithmic_iterations(spark):
    depth = 20_000
    chain_df = spark.range(depth).selectExpr("id", "id - 1 AS boss")
    with mock.patch.object(
        hierarchy, "materialize_and_count", wraps=hierarchy.materialize_and_count
    ) as materialize_spy:
        managers_df = descendant_changes(chain_df, chain_df, "id", "boss")
    assert materialize_spy.call_count <= 2 + math.log2(depth)
    assert to_multiset(managers_df) == to_multiset(
        (manager, depth - 1 - manager, 0, 0) for manager in range(depth - 1)
    )


def test_reissued_keys_require_unambiguous_email_match(table):
    # The email addresses are synthetic. Key 9 is in both snapshots; all other keys are deleted or inserted.
    prev = [
        (1, " Moved@example.org"),
        (2, "kept@example.org"),
        (3, "two@example.org"),
        (4, "two@example.org"),
    ]
    curr = [
        (11, "moved@example.org"),
        (12, "kept@example.org"),
        (13, "two@example.org"),
        (15, " "),
    ]
    prev = [*prev, (5, ""), (9, None)]
    curr = [*curr, (9, "kept@example.org"), (None, "moved@example.org")]
    schema = "id bigint, email string"
    reissued_df = identity.reissued_keys(
        table(schema, *prev), table(schema, *curr), "id", "email"
    )
    assert to_multiset(reissued_df) == to_multiset([("moved@example.org", 1, 11)])


def test_identity_clusters_link_transitively_and_ignore_shared_mailboxes(table):
    # The email addresses are synthetic.
    path = Random(0).sample(range(1000), 200)
    rows = [
        (node, f" Step{step + offset}@example.org")
        for step, node in enumerate(path)
        for offset in (0, 1)
    ]
    rows += [(node, "desk@example.org") for node in (path[0], 1001, 1002, 1003)]
    rows += [
        (1001, "pair@example.org"),
        (1002, "PAIR@example.org "),
        (None, "pair@example.org"),
    ]
    rows += [(1003, ""), (1004, " ")]
    clusters_df = identity.identity_clusters(
        [table("id bigint, email string", *rows)], "id", "email", shared_above=3
    )
    assert to_multiset(clusters_df) == to_multiset(
        [*((node, min(path), 200) for node in path), (1001, 1001, 2), (1002, 1001, 2)]
    )


def test_connected_components_converge_quickly_on_large_star_graph(spark):
    edges_df = spark.range(1, 5000).selectExpr("id AS node", "0L AS neighbour")
    with mock.patch.object(
        identity, "materialize", wraps=identity.materialize
    ) as materialize_spy:
        components_df = identity.connected_components(edges_df)
    assert materialize_spy.call_count <= 3
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [5000]
