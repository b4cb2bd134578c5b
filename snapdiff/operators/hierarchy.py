"""Change detection for parent-child hierarchies, such as reporting lines.

An id's parent is the minimum non-null parent among its rows. Its *ancestor chain* is its parent,
grandparent and so on, stopping before any ancestor that is missing from the table, is the id itself or
is already in the chain. Chains are never materialised: pointer doubling keeps one narrow row per id
and takes O(log depth) iterations, even when the graph contains cycles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import column, columns_except
from snapdiff.labels import INSERT, UPDATE, has_flag
from snapdiff.operators.skew import find_hot_keys, lookup_join
from snapdiff.operators.tally import key_flags
from snapdiff.sources.scratch import materialize, materialize_and_count

_NODE_KEY = ["graph", "node"]
_TRAVERSAL_COLUMNS = ["jump", "last", "steps", "low", "loop"]


def chain_changes(prev: DataFrame, curr: DataFrame, key: str, parent: str) -> DataFrame:
    """Return the ids in both tables whose ancestor chains differ, with both depths and roots and the ``first_difference``.

    Two chains match for as long as they follow edges present in both tables, so the first difference
    is one step past the end of the id's path in the graph of shared edges.
    """
    prev_edges = _parent_edges(prev, key, parent).selectExpr(
        "node", "parent AS old", "true AS in_prev"
    )
    curr_edges = _parent_edges(curr, key, parent).selectExpr(
        "node", "parent AS new", "true AS in_curr"
    )
    graphs = prev_edges.join(curr_edges, "node", "full").selectExpr(
        "node",
        """stack(3,
            'prev', in_prev, old,
            'curr', in_curr, new,
            'shared', in_prev AND in_curr, IF(old = new, old, NULL)
        ) AS (graph, present, parent)""",
    )
    paths = traverse_ancestors(graphs.filter("present").drop("present"))
    # A path that reaches a cycle in the shared graph is identical in both tables.
    chains = _chain_depths_and_roots(paths.filter("graph != 'shared' OR loop IS NULL"))

    def get_graph_value(graph: str, name: str) -> Column:
        return F.max(F.when(F.col("graph") == graph, F.col(name)))

    compared = chains.groupBy(F.col("node").alias(key)).agg(
        *(
            get_graph_value(side, field).alias(f"{side}_{field}")
            for field in ("depth", "top")
            for side in ("prev", "curr")
        ),
        (get_graph_value("shared", "depth") + 1).alias("first_difference"),
    )
    return compared.filter("first_difference <= greatest(prev_depth, curr_depth)")


def descendant_changes(
    prev: DataFrame, curr: DataFrame, key: str, parent: str
) -> DataFrame:
    """For each ancestor in ``curr``, count its descendants (``people``) and how many were inserted or updated."""
    weights = {
        "people": F.lit(1),
        "inserted": has_flag(INSERT),
        "updated": has_flag(UPDATE),
    }
    weights = {name: weight.cast("bigint") for name, weight in weights.items()}
    nodes = _parent_edges(curr, key, parent).join(
        key_flags(prev, curr, [key]).withColumnRenamed(key, "node"), "node"
    )
    paths = traverse_ancestors(
        nodes.withColumns({"graph": F.lit("curr"), **weights}), totals=list(weights)
    )

    # A node whose path reaches a cycle counts towards every member of that cycle.
    cyclic_paths = paths.filter("loop IS NOT NULL")
    cycle_totals = cyclic_paths.groupBy("loop").agg(
        *(F.sum(weight).alias(f"loop_{name}") for name, weight in weights.items())
    )
    cycle_members = lookup_join(
        cyclic_paths.selectExpr("jump AS node", "loop").distinct(),
        cycle_totals,
        ["loop"],
    ).drop("loop")
    descendant_counts = [
        (F.coalesce(f"loop_{name}", name) - weight).alias(name)
        for name, weight in weights.items()
    ]
    return (
        paths.join(cycle_members, "node", "left")
        .select(F.col("node").alias(parent), *descendant_counts)
        .filter("people > 0")
    )


def traverse_ancestors(edges: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` from each (``graph``, ``node``) until a root is reached or a cycle is detected.

    Every non-null parent must exist as a node. For a path that reaches a root, ``last`` is the root and
    ``steps`` is the distance to it. Otherwise, ``loop`` identifies the cycle by its smallest member and
    ``jump`` is one of its members; every member appears as some row's ``jump``. Outside cycles, each
    column in ``totals`` is summed over the node and all its descendants.

    After k iterations a row summarises the first 2^k nodes of its path: ``low`` is the smallest of them
    and ``jump`` is the next node. Two consecutive segments have the same minimum only if the path has
    completed a cycle. Finished paths are never rewritten: later contributions to their totals are stored
    as separate delta rows and aggregated at the end.
    """
    initial = edges.selectExpr(
        "*",
        "parent AS jump",
        "node AS last",
        "0L AS steps",
        "node AS low",
        "IF(false, node, NULL) AS loop",
    )
    is_unresolved = F.expr("jump IS NOT NULL AND loop IS NULL")
    frontier, unresolved_count = materialize_and_count(initial, is_unresolved)
    finished = []
    while unresolved_count:
        active, paths = frontier.filter("jump IS NOT NULL"), reduce(
            DataFrame.unionByName, finished, frontier
        )
        jump_targets = paths.filter("last IS NOT NULL").select(
            *_NODE_KEY, *_TRAVERSAL_COLUMNS
        )
        jump_targets = jump_targets.toDF(
            "graph", "jump", *(f"next_{name}" for name in _TRAVERSAL_COLUMNS)
        )
        next_frontier = lookup_join(
            active, jump_targets, ["graph", "jump"], "inner"
        ).selectExpr(
            *edges.columns,
            "next_jump AS jump",
            "next_last AS last",
            "steps + 1 + next_steps AS steps",
            "least(low, next_low) AS low",
            "coalesce(loop, next_loop, IF(low = next_low, low, NULL)) AS loop",
        )
        if totals:
            next_frontier = _add_totals(
                next_frontier,
                active.selectExpr("graph", "jump AS node", *totals),
                totals,
            )
        finished.append(frontier.filter("jump IS NULL"))
        frontier, unresolved_count = materialize_and_count(next_frontier, is_unresolved)

    paths = reduce(DataFrame.unionByName, finished, frontier)
    if not totals:
        return paths
    aggs = [
        (F.sum if name in totals else F.max)(name).alias(name)
        for name in columns_except(paths, _NODE_KEY)
    ]
    return materialize(paths.groupBy(_NODE_KEY).agg(*aggs))


def _add_totals(
    paths: DataFrame, contributions: DataFrame, totals: Sequence[str]
) -> DataFrame:
    """Add ``contributions`` to each node's totals. A node missing from ``paths`` gets a row with only its deltas."""
    deltas = contributions.groupBy(_NODE_KEY).agg(
        *(F.sum(name).alias(f"gained_{name}") for name in totals)
    )
    updated_totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"gained_{name}") for name in totals
    }
    return (
        paths.join(deltas, _NODE_KEY, "full")
        .withColumns(updated_totals)
        .select(paths.columns)
    )


def _parent_edges(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Return one (``node``, ``parent``) edge per non-null id. Dangling and self-referencing parents become null."""
    raw_edges = rows.select(
        column(key).alias("node"), column(parent).alias("parent")
    ).filter("node IS NOT NULL")
    unique_edges = raw_edges.groupBy("node").agg(F.min("parent").alias("parent"))
    valid_parents = unique_edges.selectExpr("node AS parent", "true AS known")
    edges = lookup_join(
        unique_edges, valid_parents, ["parent"], hot=find_hot_keys(rows, [parent])
    )
    return edges.selectExpr(
        "node", "IF(known AND parent != node, parent, NULL) AS parent"
    )


def _chain_depths_and_roots(paths: DataFrame) -> DataFrame:
    """Compute the ``depth`` and root (``top``) of each ancestor chain.

    A chain that enters a cycle visits every member and ends at the predecessor of its entry point.
    Entry points are found by a second traversal that treats cycle members as roots.
    """
    acyclic_chains = paths.filter("loop IS NULL").selectExpr(
        *_NODE_KEY, "int(steps) AS depth", "IF(steps > 0, last, NULL) AS top"
    )
    cyclic_paths = paths.filter("loop IS NOT NULL")
    cycle_members = cyclic_paths.selectExpr(
        "graph", "jump AS node", "true AS is_member"
    ).distinct()
    flagged = cyclic_paths.select(*_NODE_KEY, "parent", "loop").join(
        cycle_members, _NODE_KEY, "left"
    )
    paths_to_cycle = traverse_ancestors(
        flagged.selectExpr(
            *_NODE_KEY,
            "IF(is_member, NULL, parent) AS parent",
            "parent AS successor",
            "loop AS ring",
        )
    )
    cycle_edges = paths_to_cycle.filter("parent IS NULL").selectExpr(
        "graph", "ring", "successor AS last", "node AS top"
    )
    cycle_sizes = cycle_edges.groupBy("graph", "ring").agg(F.count("*").alias("size"))
    entry_points = lookup_join(cycle_edges, cycle_sizes, ["graph", "ring"]).drop("ring")
    cyclic_chains = lookup_join(
        paths_to_cycle, entry_points, ["graph", "last"], "inner"
    )
    return acyclic_chains.unionByName(
        cyclic_chains.selectExpr(*_NODE_KEY, "int(steps + size - 1) AS depth", "top")
    )
