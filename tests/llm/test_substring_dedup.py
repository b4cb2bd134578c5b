"""Tests for substring deduplication, using a brute-force sliding window search as the reference."""

from __future__ import annotations

from random import Random

import pytest

from snapdiff.llm import queries
from snapdiff.llm.statements import REPEATED_PASSAGES_SQL
from snapdiff.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.helpers import (
    to_multiset,
    run_duckdb_query,
    get_physical_plan,
    override_conf,
)
from tests.llm.helpers import line, prose, split_words, with_clashing_columns


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            removed.update(range(start, start + window) if passage in seen else ())
            seen.add(passage)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_dedup_result(result_df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    )


def test_difference_cover_is_small_and_covers_all_residues():
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 1.5 * period**0.5 + 1
    assert len(difference_cover(13)) == 4


def test_detects_window_length_match_at_every_offset_pair(docs):
    rows = []
    for first_offset in range(14):
        for second_offset in range(14):
            for length in (19, 20):
                for offset in (first_offset, second_offset):
                    words = prose(len(rows), offset) + prose(
                        (first_offset, second_offset, length), length
                    )
                    rows.append((len(rows), " ".join(words)))
    expected = list(brute_force_substring_dedup(rows, 20))
    assert sum(row[2] for row in expected) >= 14 * 14 * 20
    assert collect_dedup_result(
        remove_repeated_passages(docs(*rows).repartition(5))
    ) == to_multiset(expected)


@pytest.mark.parametrize(("window", "period"), [(12, 7), (9, 9), (8, 1)])
def test_overlapping_duplicates_from_many_sources_match_brute_force(
    docs, window, period
):
    rng = Random(window)
    rows = [
        (doc_id, line(doc_id, rng.randrange(80), 2))
        for doc_id in rng.sample(range(-99, 99), 40)
    ]
    assert collect_dedup_result(
        remove_repeated_passages(docs(*rows), window, period)
    ) == to_multiset(brute_force_substring_dedup(rows, window))


def test_handles_long_texts_and_high_frequency_passage(docs):
    common_passage = line("common", 25)
    long_text = line("long", 150_000)
    rows = [
        (doc_id, f"{line(doc_id, doc_id % 17)} {common_passage * (doc_id % 3 == 0)}")
        for doc_id in range(600)
    ]
    rows += [
        (600, long_text),
        (601, f"ahead {long_text}\n{common_passage}"),
        (602, "again " * 5000),
    ]
    assert collect_dedup_result(remove_repeated_passages(docs(*rows))) == to_multiset(
        brute_force_substring_dedup(rows, 20)
    )


def test_preserves_remaining_whitespace_and_reports_removed_ranges(docs):
    docs_df = docs((1, "a b c"), (2, "x\n\na  b\tc  é y\na b c\n"))
    _, deduped_row = sorted(
        remove_repeated_passages(docs_df, window=3, period=3).collect()
    )
    assert deduped_row.text == "x\n\né y\n" and deduped_row.removed == [(1, 4), (5, 8)]


def test_handles_edge_case_rows(docs, at_either_size):
    rows = [
        (None, "a b c"),
        *[(1, "a b c")] * 3,
        (1, "a b c d"),
        (2, "b c d"),
        (2, "e"),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(docs(*rows)), window=3, period=2
    )
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        (2, "") if row == (2, "b c d") else row for row in rows
    )
    assert remove_repeated_passages(docs()).isEmpty()


def test_query_matches_reference_sql_and_shuffles_text_once(spark, corpus_dir):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.repeated_passages(spark, corpus_dir)
        assert to_multiset(result_df.collect()) == to_multiset(
            run_duckdb_query(corpus_dir, REPEATED_PASSAGES_SQL)
        )
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 2
    )
