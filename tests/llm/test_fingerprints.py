"""Tests for content-defined chunking, using a byte-by-byte rolling hash as the reference."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapdiff.llm.fingerprints import (
    GEAR_TABLE,
    find_chunk_boundaries,
    containment,
    fingerprint,
    with_fingerprints,
)
from tests.llm.helpers import line, with_clashing_columns


def compute_chunk_lengths(data: bytes, target_size: int) -> list[int]:
    lengths = []
    rolling_hash = 0
    length = 0
    base_threshold = 65536 // target_size
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 65536
        length = length + 1
        threshold = (
            0
            if length < target_size // 4
            else base_threshold // 4 if length < target_size else base_threshold * 4
        )
        if rolling_hash < threshold or length == 4 * target_size:
            lengths.append(length)
            length = 0
    return lengths + [length] * (length > 0)


@pytest.mark.parametrize("normal", [64, 100, 512])
def test_batched_chunking_matches_per_text_reference(normal):
    texts = [
        b"",
        line(1, 4000).encode(),
        b"x",
        b"a" * 5000,
        b"",
        *(line(n, n).encode() for n in range(60)),
        b"",
    ]
    offsets = np.array([0, *accumulate(map(len, texts))])
    starts, ends = find_chunk_boundaries(
        np.frombuffer(b"".join(texts), np.uint8), offsets, normal
    )
    assert (ends - starts).tolist() == [
        length for text in texts for length in compute_chunk_lengths(text, normal)
    ]
    assert (
        0.8 * normal < np.median(compute_chunk_lengths(texts[1], normal)) < 1.4 * normal
    )


def test_containment_approximates_byte_overlap_and_is_shift_resistant(table):
    text = line(1, 10_000)
    other_text = line(2, 10_000)
    cases = {
        (text, text): 1,
        (text, f"é{text}"): 1,
        (text, f"{other_text} {text}"): 1,
        (f"{other_text} {text}", text): 0.5,
        (text, text[len(text) // 2 :] + text[: len(text) // 2]): 1,
        (text, other_text): 0,
        (text, None): 0,
        ("", text): 0,
        ("", None): 1,
    }
    pairs_df = table("part string, whole string", *cases)
    results = pairs_df.withColumn(
        "share", containment(fingerprint("part"), fingerprint("whole"))
    ).collect()
    assert {(row.part, row.whole): row.share for row in results} == pytest.approx(
        cases, abs=0.02
    )


def test_handles_edge_case_rows(docs):
    long_text = line("long", 200_000)
    result_df = with_fingerprints(
        with_clashing_columns(
            docs((None, long_text), (1, "x"), (1, long_text), (2, None), (2, ""))
        )
    )
    sizes = sorted(
        result_df.groupBy("fingerprint")
        .count()
        .select(F.size("fingerprint"), "count")
        .collect()
    )
    assert (
        sizes[:2] == [(0, 2), (1, 1)]
        and sizes[2][0] > len(long_text) / 100
        and sizes[2][1] == 2
    )
    assert with_fingerprints(docs()).isEmpty()
