"""Vectorized tokenization of text batches into hashed words, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from snapdiff.llm.batches import get_text_buffers
from snapdiff.llm.hashing import hash_ranges

# Inclusive code point ranges of the main Unicode blocks for each script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is reserved for non-letters, and 1 for letters outside SCRIPT_RANGES.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


class TokenizedWords(NamedTuple):
    """The words in a batch of texts, in order. Offsets index into ``units``, relative to the start of the batch."""

    units: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Text i contains the words ``bounds[i]:bounds[i + 1]``."""
    owners: np.ndarray
    """Index of the text that contains each word."""

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` consecutive words within a single text."""
        end_text_indices = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def tokenize_by_whitespace(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace without normalization. ``units`` holds bytes."""
    data, offsets = get_text_buffers(texts)
    return _split_into_words(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_by_script(texts: pa.Array) -> TokenizedWords:
    """Split texts into lowercase runs of same-script letters. ``units`` holds code points and ``kinds`` script IDs."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        get_text_buffers(lowercased)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(lowercased).to_numpy())])
    return _split_into_words(
        code_points,
        offsets,
        _build_script_table(int(code_points.max(initial=0))).take(code_points),
    )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse index of every input hash."""
    inverse, unique_hashes = pd.factorize(hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[inverse] = np.arange(len(hashes))
    return unique_indices, inverse


def _build_script_table(max_code_point: int) -> np.ndarray:
    script_ids = np.ones(max_code_point + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids * np.char.isalpha(
        np.arange(max_code_point + 1, dtype=np.uint32).view("U1")
    )


def _split_into_words(
    units: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> TokenizedWords:
    """Split ``units`` into words: runs of the same nonzero character class within a single text."""
    is_boundary = np.ones(len(units) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    run_boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(char_classes[run_boundaries[:-1]])
    starts = run_boundaries[word_runs]
    ends = run_boundaries[word_runs + 1]
    bounds = np.searchsorted(starts, offsets)
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return TokenizedWords(
        units,
        offsets,
        starts,
        ends,
        char_classes[starts],
        hash_ranges(units, starts, ends),
        bounds,
        text_indices,
    )
