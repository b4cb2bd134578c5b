"""Identity resolution: link business keys through a secondary identifier, such as an email address.

Identifiers are trimmed and lower-cased before matching. Null and empty identifiers are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import column
from snapdiff.operators.skew import lookup_join
from snapdiff.sources.scratch import materialize, materialize_and_count


def reissued_keys(
    prev: DataFrame, curr: DataFrame, key: str, identifier: str
) -> DataFrame:
    """Return the identifiers that map to exactly one deleted key, exactly one new key, and no key present in both tables."""
    prev_pairs = _key_identifier_pairs(prev, key, identifier)
    curr_pairs = _key_identifier_pairs(curr, key, identifier)
    pairs = prev_pairs.withColumn("is_prev", F.lit(True)).union(
        curr_pairs.withColumn("is_prev", F.lit(False))
    )
    key_statuses = pairs.groupBy("node").agg(
        F.bool_and("is_prev").alias("gone"), (~F.bool_or("is_prev")).alias("new")
    )
    flagged = lookup_join(
        pairs.filter("handle != ''"), key_statuses.filter("gone OR new"), ["node"]
    ).selectExpr(
        "handle",
        "IF(gone, node, NULL) AS old_node",
        "IF(new, node, NULL) AS new_node",
        "gone IS NULL AS stayed",
    )
    key_mappings = flagged.groupBy("handle").agg(
        F.min("old_node"),
        F.min("new_node"),
        F.expr(
            "min(old_node) = max(old_node) AND min(new_node) = max(new_node) AND NOT any(stayed) AS one_to_one"
        ),
    )
    return (
        key_mappings.filter("one_to_one")
        .drop("one_to_one")
        .toDF(identifier, f"old_{key}", f"new_{key}")
    )


def identity_clusters(
    tables: Iterable[DataFrame], key: str, identifier: str, shared_above: int
) -> DataFrame:
    """Cluster keys that are transitively linked by identifiers, returning each with ``cluster_id`` and ``cluster_size``.

    An identifier used by more than ``shared_above`` keys is treated as shared and ignored. Each key is
    linked only to the identifier's smallest key, so there is at most one edge per (key, identifier) pair.
    """
    pairs = reduce(
        DataFrame.union,
        (_key_identifier_pairs(table, key, identifier) for table in tables),
    )
    distinct_pairs = materialize(pairs.filter("handle != ''").distinct())
    identifier_stats = distinct_pairs.groupBy("handle").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        distinct_pairs,
        identifier_stats.filter(F.col("holders").between(2, shared_above)),
        ["handle"],
        "inner",
    )
    members = materialize(connected_components(edges.select("node", "neighbour")))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        F.col("node").alias(key), "cluster_id", "cluster_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (``node``, ``neighbour``) edges, ignoring self-loops.

    Returns each ``node`` with its ``component``, which is the id of a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the id
    that has the lowest hash in its neighbourhood, with a new hash seed per iteration. The graph shrinks
    geometrically, so even a single long path takes O(log n) iterations. On alternate iterations a node
    cannot choose itself, which collapses all the leaves of a star graph in one step.
    """
    symmetric_edges_expr = (
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    graph, edge_count = materialize_and_count(
        edges.filter("node != neighbour").selectExpr(symmetric_edges_expr)
    )
    mappings = []
    while edge_count:
        seed = F.lit(len(mappings))
        node_rank, neighbour_rank = (
            F.struct(F.xxhash64(seed, name), F.col(name).alias("id"))
            for name in ("node", "neighbour")
        )
        candidate = (
            neighbour_rank if len(mappings) % 2 else F.least(node_rank, neighbour_rank)
        )
        mapping = materialize(
            graph.groupBy("node").agg(F.min(candidate)["id"].alias("component"))
        )
        mappings.append(mapping)
        contracted = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(graph, mapping), mapping
        )
        graph, edge_count = materialize_and_count(
            contracted.filter("node != neighbour").distinct()
        )

    components = graph.toDF("node", "component")
    for mapping in reversed(mappings):
        final_ids = components.toDF("component", "final")
        components = lookup_join(mapping, final_ids, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _relabel_and_reverse_edges(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's source with its component and reverse the edge, so a second call relabels the other endpoint."""
    return lookup_join(graph, mapping, ["node"], "inner").selectExpr(
        "neighbour AS node", "component AS neighbour"
    )


def _key_identifier_pairs(rows: DataFrame, key: str, identifier: str) -> DataFrame:
    pairs = rows.select(
        column(key).alias("node"), F.lower(F.trim(column(identifier))).alias("handle")
    )
    return pairs.filter("node IS NOT NULL")
