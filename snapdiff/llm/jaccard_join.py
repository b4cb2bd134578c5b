"""Near-duplicate grouping using an exact Jaccard join with prefix filtering under multiple token orderings.

Under any global token ordering, two similar sets must share a token in their *prefixes* (their leading
tokens). Candidate pairs are generated from the prefixes under one ordering, and are verified only if
their prefixes also overlap under every other ordering (Rong et al., 2013).

A group of n near duplicates has O(n^2) links, but n - 1 are enough to connect it, so the join runs in two
passes. The first compares each set with the pivot (the most typical set) for each of its prefix tokens,
which connects most of every group. The second checks all candidate pairs still in different components.
The resulting connected components are identical to those of the full join.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of
from snapdiff.llm.batches import select_id_and_text
from snapdiff.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    deduplicate_documents,
    exclude_documents,
)
from snapdiff.llm.shingles import build_weighted_sets
from snapdiff.operators.identity import connected_components
from snapdiff.operators.skew import balanced_join, find_hot_keys, lookup_join
from snapdiff.sources.scratch import materialize

# Number of 64-bit words in a set's parity signature. Each token flips one bit.
PARITY_WORDS = 8


class SimilarityJoin(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets share a ``set_id``.

    ``members`` has ``doc_id``, ``set_id`` and ``n_shingles`` for each input row. ``links`` has one row per
    pair of similar sets: ``one``, ``other`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    orders: int = 3,
    hot_documents: int = 2000,
) -> SimilarityJoin:
    """Return all similar pairs as defined by :func:`find_near_duplicate_groups`, with the same edge-case handling.

    Exact duplicates are not expanded, but n distinct near duplicates yield O(n^2) links. Prefer groups if they suffice.
    """
    members, sets, least = _prepare_join_inputs(
        docs, threshold, width, orders, hot_documents
    )
    pairs = _generate_cross_component_pairs(
        sets.withColumn("component", F.col("set_id")), least
    )
    return SimilarityJoin(
        members.selectExpr(f"{DOCUMENT_KEY}.doc_id", "set_id", "size AS n_shingles"),
        _verified(pairs.select("one", "other"), sets, least, orders),
    )


def count_links(join: SimilarityJoin) -> DataFrame:
    """Return the join's members with ``n_links``, the number of other linked rows, including exact duplicates.

    Sets are weighted by row count, so exact duplicates are never expanded into pairs. Null or blank text has no links.
    """
    row_counts = materialize(
        join.members.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.count("*").alias("rows"))
    )
    edges = materialize(
        join.links.selectExpr("stack(2, one, other, other, one) AS (linked, set_id)")
    )
    near_dup_counts = lookup_join(edges, row_counts, ["set_id"], "inner").selectExpr(
        "linked AS set_id", "rows"
    )
    exact_dup_counts = row_counts.selectExpr("set_id", "rows - 1 AS rows")
    totals = materialize(
        near_dup_counts.union(exact_dup_counts)
        .groupBy("set_id")
        .agg(F.sum("rows").alias("n_links"))
    )
    return (
        lookup_join(join.members, totals, ["set_id"])
        .select(*join.members.columns, "n_links")
        .fillna({"n_links": 0})
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    orders: int = 3,
    hot_documents: int = 2000,
) -> DataFrame:
    """Group documents that are transitively linked by a Jaccard similarity of at least ``threshold``.

    Each document is represented by the set of 64-bit hashes of its ``width``-word shingles. ``orders`` and
    ``hot_documents`` affect only performance.

    Returns one row per input row (none for empty input): ``doc_id``, ``n_shingles``, ``component_id``
    (the group's smallest id) and ``component_size`` (its row count). Other columns are ignored.
    Null or blank text is never linked. Each row is evaluated on its full text without truncation,
    even if its id is null or duplicated. ``component_id`` is null if every id in the group is null.
    """
    return _assign_groups(docs, threshold, width, orders, hot_documents).select(
        F.col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("leader")["doc_id"].alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    orders: int = 3,
    hot_documents: int = 2000,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by row hash. Rows with null or
    blank text belong to no group and are always kept. Empty input yields empty output.
    """
    grouped = _assign_groups(docs, threshold, width, orders, hot_documents).filter(
        "component_size > 1"
    )
    grouped = materialize(
        grouped.select(
            DOCUMENT_KEY, (F.col(DOCUMENT_KEY) == F.col("leader")).alias("leads")
        )
    )
    duplicate_keys = (
        grouped.filter("leads").groupBy(DOCUMENT_KEY).count().filter("count > 1")
    )
    return deduplicate_documents(
        exclude_documents(docs, grouped.filter("NOT leads")), duplicate_keys
    )


def _prepare_join_inputs(
    docs: DataFrame, threshold: float, width: int, orders: int, hot_documents: int
) -> tuple[DataFrame, DataFrame, Fraction]:
    """Return the row-to-set mapping, the sets that may have links, and the threshold as an exact fraction."""
    if not 0 < threshold <= 1 or min(width, orders, hot_documents) < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and width, orders and hot_documents at least 1"
        )
    least = Fraction(threshold).limit_denominator(10_000)
    members, tokens = build_weighted_sets(
        select_id_and_text(docs).select(document_key(), "text"), width, hot_documents
    )
    return members, materialize(_with_prefixes(tokens, least, orders)), least


def _assign_groups(
    docs: DataFrame, threshold: float, width: int, orders: int, hot_documents: int
) -> DataFrame:
    """Return each row's key, set ``size``, group representative (``leader``) and ``component_size``."""
    members, sets, least = _prepare_join_inputs(
        docs, threshold, width, orders, hot_documents
    )
    assignments = materialize(
        _with_component(members, _find_components(sets, least, orders))
    )
    key = F.col(DOCUMENT_KEY)
    groups = materialize(
        assignments.filter("size > 0")
        .groupBy("component")
        .agg(
            F.min_by(key, F.struct(key["doc_id"].isNull(), key)).alias("leader"),
            F.count("*").alias("rows"),
        )
    )
    return lookup_join(assignments, groups, ["component"]).select(
        key,
        "size",
        F.coalesce("leader", key).alias("leader"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def _with_prefixes(tokens: DataFrame, least: Fraction, orders: int) -> DataFrame:
    """Return one row with tokens and prefixes for each set that shares enough shingles to reach the threshold.

    The first ordering puts rare tokens first. Later orderings use increasingly coarse frequency buckets and
    sort by hash within each bucket. ``rest`` is the suffix weight from a token to the end of its set, an upper
    bound on the overlap with any set that shares no earlier token. ``outline`` holds the set's total token
    weight and its parity signature.
    """
    set_window = Window.partitionBy("set_id")
    scaled_min_overlap = F.col("size") * least.numerator
    tokens = tokens.withColumn("shared", F.sum("weight").over(set_window))
    tokens = tokens.filter(F.col("shared") * least.denominator >= scaled_min_overlap)
    prefixes = []
    for order in range(orders):
        rank = F.floor(F.log2("frequency") / order) if order else F.col("frequency")
        desc_window = set_window.orderBy(
            rank.desc(), F.xxhash64(F.lit(order), "token"), "token"
        )
        suffix_col = f"rest_{order}"
        tokens = tokens.withColumn(
            suffix_col,
            F.sum("weight").over(desc_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        entry = (
            F.col("token")
            if order
            else F.struct("token", F.col(suffix_col).alias("rest"))
        )
        in_prefix = F.col(suffix_col) * least.denominator >= scaled_min_overlap
        prefixes.append(
            F.collect_list(F.when(in_prefix, entry)).alias(f"prefix_{order}")
        )
    word = F.pmod(F.shiftright("token", 6), PARITY_WORDS)
    bit = F.expr("shiftleft(1L, int(token & 63))")
    parities = [
        F.bit_xor(F.when(word == i, bit).otherwise(0)).alias(f"parity_{i}")
        for i in range(PARITY_WORDS)
    ]
    return tokens.groupBy("set_id", "size").agg(
        F.struct(F.sum("weight").alias("shared"), *parities).alias("outline"),
        (F.sum(F.col("weight") * F.log("frequency")) / F.col("size")).alias(
            "typicality"
        ),
        F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias(
            "weights"
        ),
        *prefixes,
    )


def _find_components(sets: DataFrame, least: Fraction, orders: int) -> DataFrame:
    """Return the connected ``component`` of each set (``node``) that has at least one link."""
    postings = sets.select("set_id", "size", "typicality", F.inline("prefix_0"))
    pivot_links = _verified(_generate_pivot_pairs(postings, least), sets, least, orders)
    first_pass = materialize(
        connected_components(
            pivot_links.selectExpr("one AS node", "other AS neighbour")
        )
    )

    cross_links = _verified(
        _generate_cross_component_pairs(_with_component(sets, first_pass), least),
        sets,
        least,
        orders,
    )
    second_pass = materialize(
        connected_components(cross_links.select("node", "neighbour"))
    )
    merged = lookup_join(
        first_pass, second_pass.toDF("component", "merged"), ["component"]
    )
    new_nodes = second_pass.join(
        first_pass.selectExpr("component AS node").distinct(), "node", "left_anti"
    )
    return merged.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(new_nodes)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components.toDF("set_id", "component"), ["set_id"])
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _generate_pivot_pairs(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each set with the pivot for each of its prefix tokens: the posting with the highest ``typicality``."""
    pivots = postings.groupBy("token").agg(
        F.max(F.struct("typicality", "set_id", "size", "rest")).alias("pivot")
    )
    pairs = lookup_join(postings, materialize(pivots), ["token"], "inner").filter(
        "set_id != pivot.set_id"
    )
    candidates = pairs.filter(
        _meets_jaccard_threshold(
            F.least("rest", "pivot.rest"), F.col("size") + F.col("pivot.size"), least
        )
    )
    return candidates.selectExpr("set_id AS one", "pivot.set_id AS other").distinct()


def _generate_cross_component_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Generate all candidate pairs whose components (``node`` and ``neighbour``) differ.

    The smaller set in a pair uses a shorter prefix, since the other set is at least as large.
    Postings in a token's largest component are never joined with each other.
    """
    postings = sets.select(
        "set_id", "size", "component", "outline", F.inline("prefix_0")
    )
    postings = postings.withColumn(
        "as_smaller", _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), least)
    )
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("holders"),
        F.min(F.when(F.col("as_smaller"), F.col("size"))).alias("smallest"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(F.struct("holders", "component"))["component"].alias("main"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("components"),
    )
    eligible = materialize(
        lookup_join(
            postings,
            materialize(token_stats.filter("components > 1")),
            ["token"],
            "inner",
        )
        .filter(
            _meets_jaccard_threshold(
                F.col("rest"), F.col("size") + F.col("smallest"), least
            )
        )
        .withColumn("it", F.struct("set_id", "size", "rest", "component", "outline"))
        .selectExpr("token", "component = main AS in_main", "as_smaller", "it")
    )
    join_key_expr = "explode(IF(in_main, array(false), array(false, true))) AS in_main"
    smaller = eligible.filter("as_smaller").selectExpr(
        "token", join_key_expr, "it AS a"
    )
    pairs = balanced_join(
        smaller,
        eligible.selectExpr("token", "in_main", "it AS b"),
        ["token", "in_main"],
        "inner",
    )
    # Each differing parity bit implies a token that is in only one of the sets, which bounds the overlap.
    hamming_distance = sum(
        F.expr(f"bit_count(a.outline.parity_{i} ^ b.outline.parity_{i})")
        for i in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        "a.rest",
        "b.rest",
        F.shiftright(
            F.expr("a.outline.shared + b.outline.shared") - hamming_distance, 1
        ),
    )
    candidates = pairs.filter(
        "a.component != b.component AND (a.size, a.set_id) < (b.size, b.set_id)"
    ).filter(
        _meets_jaccard_threshold(max_overlap, F.col("a.size") + F.col("b.size"), least)
    )
    output_exprs = [
        "a.set_id AS one",
        "b.set_id AS other",
        "a.component AS node",
        "b.component AS neighbour",
    ]
    return candidates.selectExpr(*output_exprs).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, least: Fraction, orders: int
) -> DataFrame:
    """Return the pairs (``one``, ``other``) that pass the remaining prefix filters and meet the Jaccard threshold."""
    pairs = materialize(pairs)
    hot_keys = {id_col: find_hot_keys(pairs, [id_col]) for id_col in ("one", "other")}

    def join_set_columns(rows: DataFrame, *columns: str) -> DataFrame:
        for id_col, alias in zip(hot_keys, "ab"):
            lookup_df = sets.select(
                F.col("set_id").alias(id_col), F.struct(*columns).alias(alias)
            )
            rows = lookup_join(rows, lookup_df, [id_col], "inner", hot_keys[id_col])
        return rows

    candidates = pairs
    prefixes = [f"prefix_{order}" for order in range(1, orders)]
    if prefixes:
        prefixes_overlap = all_of(
            F.arrays_overlap(f"a.{prefix}", f"b.{prefix}") for prefix in prefixes
        )
        candidates = (
            join_set_columns(pairs, *prefixes)
            .filter(prefixes_overlap)
            .select(*pairs.columns)
        )
    shared_weights = F.map_zip_with(
        "a.weights", "b.weights", lambda _, a, b: F.when(a == b, a).otherwise(0)
    )
    overlap = F.aggregate(
        F.map_values(shared_weights),
        F.lit(0).cast("long"),
        lambda acc, weight: acc + weight,
    )
    size_sum = F.col("a.size") + F.col("b.size")
    matches = join_set_columns(candidates, "size", "weights").filter(
        _meets_jaccard_threshold(overlap, size_sum, least)
    )
    return matches.select(
        *pairs.columns, (overlap / (size_sum - overlap)).alias("similarity")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, least: Fraction
) -> Column:
    """Check whether two sets with this overlap meet the Jaccard threshold ``least``, using integer arithmetic."""
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator
