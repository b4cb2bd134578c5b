"""Tests for chunking, tokenization and hashing, using plain Python as the reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdiff.llm.batches import iter_chunks
from snapdiff.llm.hashing import hash_ranges, lookup_hashes
from snapdiff.llm.words import tokenize_by_script, tokenize_by_whitespace
from tests.llm.helpers import split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\r\x00\x1f\x85\xa0aAé😀", max_size=30),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_hashes_match_iff_tokens_are_equal(texts):
    tokens = tokenize_by_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokens.counts().tolist() == [len(split_words(text)) for text in texts]
    assert [
        tokens.units[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert (
        len(set(expected))
        == len(set(tokens.hashes))
        == len(set(zip(expected, tokens.hashes)))
    )


def test_tokenize_by_script_splits_on_punctuation_and_script_changes():
    tokens = tokenize_by_script(pa.array(["«Été», ÉTÉ42abcабв", None, "été"]))
    decoded = [
        "".join(map(chr, tokens.units[start:end]))
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    assert decoded == [
        "été",
        "été",
        "abc",
        "абв",
        "été",
    ] and tokens.owners.tolist() == [0, 0, 0, 0, 2]
    assert len(set(tokens.hashes)) == 3


def test_range_hash_depends_on_every_byte_at_any_length():
    for length in (1, 8, 9, 256, 257, 300):
        variants = np.vstack([np.eye(length), np.zeros((2, length))]).astype(np.uint8)
        starts = np.arange(len(variants)) * length
        hashes = hash_ranges(variants.ravel(), starts, starts + length)
        assert len(set(hashes)) == length + 1 and hashes[-1] == hashes[-2]


def test_lookup_hashes_finds_matches_in_sorted_keys():
    hash_indices, key_indices = lookup_hashes(
        np.array([-5, 3, 1 << 40]), np.array([3, 0, 1 << 40, 1 << 41, -5])
    )
    assert (hash_indices.tolist(), key_indices.tolist()) == ([0, 2, 4], [1, 2, 0])
    assert len(lookup_hashes(np.array([], np.int64), np.array([1]))[0]) == 0


def test_iter_chunks_does_not_split_or_drop_rows():
    texts = ["x" * size for size in (3, 3, 3, 50, 0, 4)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], size=5)
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts
