"""Tests for tokenization, bin packing plans and round trips through packed sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapdiff.llm import queries, tokens
from snapdiff.llm.packing import assemble_sequences, pack_documents, pack_pieces
from snapdiff.llm.patterns import plan_sequences, solve_lp_relaxation
from snapdiff.llm.tokens import CachedWordEncoder, tokenize_to_pieces
from tests.helpers import to_multiset
from tests.llm.helpers import line, with_clashing_columns

FRAGMENTS = [
    *"   \n\n\t\r\x1c\x85\xa0 .,'!9é中😀",
    "a",
    "s",
    "ll",
    "The",
    "word",
    "<|endoftext|>",
]


@cache
def load_word_encoder() -> CachedWordEncoder:
    return CachedWordEncoder(
        Path(queries.get_tokenizer_path()).read_text(encoding="utf-8")
    )


def get_token_ids(text: str | None) -> list[int]:
    return (
        load_word_encoder().tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def count_tokens_per_sequence(packed_rows) -> Counter:
    """Count the tokens in each sequence, asserting that its pieces have no gaps or overlaps."""
    token_counts = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return token_counts


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer(texts):
    ids, counts = load_word_encoder().encode(pa.array(texts, pa.string()))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [get_token_ids(text) for text in texts]


def test_word_encoder_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 50)
    for text in (line(seed, 600) for seed in range(3)):
        assert load_word_encoder().encode(pa.array([text]))[
            0
        ].tolist() == get_token_ids(text)


def test_other_tokenizers_fall_back_to_whole_text_encoding(docs):
    tokenizer_path = str(
        Path(queries.get_tokenizer_path()).with_name("word_bpe_49k.json")
    )
    text = "Two  Words, again"
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(
        tokenize_to_pieces(docs((1, text)), tokenizer_path, 99, 7).first().ids, "<u4"
    ).tolist() == [*expected, 7]


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert sum(plan_sequences(histogram, 1000).values()) <= 9001


@pytest.mark.parametrize(
    ("shortest", "longest", "count"),
    [(1, 256, 9), (1, 9, 5000), (65, 128, 5000), (20, 99, 10**12)],
)
def test_plan_assigns_each_piece_once_and_is_near_optimal(shortest, longest, count):
    demand = np.zeros(257, np.int64)
    num_lengths = longest - shortest + 1
    demand[shortest : longest + 1] = np.random.default_rng(0).multinomial(
        count, [1 / num_lengths] * num_lengths
    )
    histogram = {
        length: int(num_pieces)
        for length, num_pieces in enumerate(demand)
        if num_pieces
    }
    plan = plan_sequences(histogram, 256)
    slot_counts = Counter()
    for pattern, num_sequences in plan.items():
        assert sum(pattern) <= 256
        slot_counts.update(
            {
                length: copies * num_sequences
                for length, copies in Counter(pattern).items()
            }
        )
    lower_bound = solve_lp_relaxation(demand).lower_bound
    assert (
        slot_counts == histogram
        and lower_bound * (1 - 1e-9)
        <= sum(plan.values())
        <= math.ceil(1.01 * lower_bound) + 1
    )


def test_edge_case_documents_round_trip_through_packing(docs):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 31),
        (5, line("long", 20_000)),
    ]
    packed_df = pack_documents(
        with_clashing_columns(docs(*rows)),
        queries.get_tokenizer_path(),
        capacity=32,
        end_id=2,
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows, expected = packed_df.collect(), []
    for doc_id, text in rows:
        ids = [*get_token_ids(text), 2]
        ends = range(len(ids) % 32 or 32, len(ids) + 1, 32)
        expected += [
            (doc_id, piece, max(0, end - 32), ids[max(0, end - 32) : end])
            for piece, end in enumerate(ends)
        ]
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_rows
    ]
    assert (
        to_multiset(actual) == to_multiset(expected)
        and max(count_tokens_per_sequence(packed_rows).values()) == 32
    )


def test_packs_duplicate_rows_and_rejects_invalid_lengths(spark, table):
    pieces_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 4, 3) AS length", "'old' AS offset", "0 AS rank", "0 AS row"
    )
    assert count_tokens_per_sequence(
        pack_pieces(pieces_df, 10).collect()
    ) == dict.fromkeys(range(1000), 10)
    for length in (None, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            pack_pieces(table("length int", (length,), (1,)), 10)


def test_query_packs_all_corpus_tokens_with_minimal_padding(spark, corpus_dir):
    ids_by_doc = {
        row.doc_id: [*get_token_ids(row.text), 2]
        for row in queries.table(spark, corpus_dir, "documents").collect()
    }
    packed_rows = queries.packed_sequences(spark, corpus_dir).collect()
    for row in packed_rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    token_counts = count_tokens_per_sequence(packed_rows)
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        token_counts.total() == total_tokens
        and max(token_counts.values()) == 1024
        and len(token_counts) <= total_tokens / 1024 + 3
    )
