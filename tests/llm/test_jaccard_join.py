"""Tests for near-duplicate grouping, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest import mock

import pytest

from snapdiff.llm import jaccard_join, queries
from snapdiff.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_near_duplicate_groups,
    similarity_join,
)
from snapdiff.llm.statements import NEAR_DUPLICATES_SQL
from snapdiff.session import BROADCAST_BYTES
from tests.helpers import to_multiset, run_duckdb_query, override_conf
from tests.llm.helpers import line, prose, split_words, with_clashing_columns


def shingles(text, width=5):
    words = split_words(text.encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_jaccard_groups(rows, threshold="0.75", width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return to_multiset(
        (doc_id, len(shingle_sets[doc_id]), min(group), len(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(words, rng, num_edits, vocab_size=10_000):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = prose(
            rng.random(), rng.randint(0, 2), vocab_size
        )
    return words


@pytest.mark.parametrize(
    ("threshold", "width", "orders", "hot"), [("0.75", 5, 3, 2000), ("0.6", 1, 4, 25)]
)
def test_groups_match_brute_force_near_threshold(docs, threshold, width, orders, hot):
    rng = Random(width)
    texts = [prose(seed, 14 * width + 10 * seed, 60) for seed in range(4)]
    while len(texts) < 200:
        texts.append(
            apply_random_edits(
                rng.choice(texts), rng, rng.randint(1, 4 if width > 1 else 24), 200
            )
            or ["word"]
        )
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), 200), texts)
    ]
    expected = brute_force_jaccard_groups(rows, threshold, width)
    assert 10 < len({row[2] for row in expected}) < 150
    assert (
        to_multiset(
            find_near_duplicate_groups(
                docs(*rows), float(threshold), width, orders, hot
            )
        )
        == expected
    )


def test_similarity_join_returns_each_link_between_distinct_sets_once(docs):
    rng, base_words = Random(0), prose("base", 100)
    rows = [
        (doc_id, " ".join(apply_random_edits(base_words, rng, doc_id % 4)))
        for doc_id in range(80)
    ]
    members_df, links_df = similarity_join(docs(*rows))
    shingle_sets = {
        member.set_id: shingles(rows[member.doc_id][1])
        for member in members_df.collect()
    }
    pairs = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.75]
    assert len(shingle_sets) < 62 and 100 < len(expected) < len(pairs) - 100
    assert to_multiset(
        (*sorted(link[:2]), link.similarity) for link in links_df.collect()
    ) == to_multiset(expected)


def test_count_links_includes_exact_and_near_duplicates(docs):
    rng, base_words = Random(1), prose("base", 100)
    rows = [
        (doc_id, " ".join(apply_random_edits(base_words, rng, doc_id % 5)))
        for doc_id in range(40)
    ]
    rows += [rows[1], (None, rows[2][1]), (50, None), (51, ""), (51, ""), (52, "alone")]
    shingle_sets = [shingles(text or "") for _, text in rows]
    expected_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    counts_df = count_links(similarity_join(with_clashing_columns(docs(*rows))))
    assert to_multiset(counts_df.select("doc_id", "n_links")) == to_multiset(
        (row[0], count) for row, count in zip(rows, expected_counts)
    )
    assert count_links(similarity_join(docs())).isEmpty()


def test_threshold_is_exact_and_grouping_is_transitive(docs):
    words = prose("chain", 200)
    long_text = line("long", 120_000)
    # With 75, 100, 133 and 178 shingles, the first three are linked transitively; the last just misses the threshold.
    rows = [
        (doc_id, " ".join(words[: size + 4]))
        for doc_id, size in enumerate([75, 100, 133, 178])
    ]
    rows += [
        (4, "Two WORDS"),
        (5, "two\twords "),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [(9, long_text), (10, f"{long_text} x")]
    groups = find_near_duplicate_groups(docs(*rows)).collect()
    assert [row.component_id for row in sorted(groups)] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
    ]
    assert to_multiset(groups) == brute_force_jaccard_groups(rows)


def test_large_group_and_common_passage_need_few_comparisons_per_document(docs):
    rng = Random(0)
    base_words = prose("base", 200)
    passage = line("passage", 60)
    rows = [
        (doc_id, " ".join(apply_random_edits(base_words, rng, 2)))
        for doc_id in range(1000)
    ]
    rows += [(doc_id, f"{passage} {line(doc_id, 15)}") for doc_id in range(1000, 2000)]
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        groups_df = find_near_duplicate_groups(docs(*rows), hot_documents=200)
    assert to_multiset(groups_df.select("component_id")) == to_multiset(
        [(0,)] * 1000 + [(doc_id,) for doc_id in range(1000, 2000)]
    )
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 2 * len(
        rows
    )


def test_prunes_template_variants_just_below_threshold(docs):
    rng = Random(0)
    template = prose("template", 200)
    rows = []
    for doc_id in range(600):
        replaced_positions = set(rng.sample(range(5, 195, 5), 5))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}" if i in replaced_positions else word
                    for i, word in enumerate(template)
                ),
            )
        )
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        assert to_multiset(
            find_near_duplicate_groups(docs(*rows), hot_documents=100)
        ) == brute_force_jaccard_groups(rows)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 10 * len(
        rows
    )


def test_handles_edge_case_rows(docs, as_if_large):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c"),
        (9, "C"),
        (None, "d"),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    expected = [
        (None, 1, 7, 3),
        (7, 1, 7, 3),
        (7, 1, 7, 3),
        (7, 1, 7, 2),
        (9, 1, 7, 2),
        (None, 1, None, 1),
    ]
    singletons = [(doc_id, 0, doc_id, 1) for doc_id in (1, 2, 3)]
    assert to_multiset(
        find_near_duplicate_groups(with_clashing_columns(docs(*rows)))
    ) == to_multiset(expected + singletons)


@pytest.mark.parametrize("broadcast_bytes", ["1", "1000000"])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, docs, broadcast_bytes
):
    expected = [(7, "a b"), (8, "c"), (None, "d"), (1, None), (1, None), (2, "")]
    docs_df = with_clashing_columns(
        docs(*expected, (None, "a b"), (7, "a b"), (8, "A B"), (None, "d"))
    )
    with override_conf(spark, {BROADCAST_BYTES: broadcast_bytes}):
        deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) == to_multiset(with_clashing_columns(docs(*expected)))


def test_query_matches_reference_sql(spark, corpus_dir):
    assert to_multiset(queries.near_duplicates(spark, corpus_dir)) == to_multiset(
        run_duckdb_query(corpus_dir, NEAR_DUPLICATES_SQL)
    )
