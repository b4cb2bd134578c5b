"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from snapdiff.llm.batches import (
    iter_chunks,
    select_id_and_text,
    concat_ranges,
    get_text_buffers,
)
from snapdiff.llm.hashing import hash_ranges
from snapdiff.llm.words import distinct

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")
# A task clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 1 << 22
WORDS_PER_CALL = 250


def tokenize_to_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode each text in full, append ``end_id``, and split the ids into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each output row has ``doc_id``, the
    ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` packed as little-endian 32-bit integers.
    A null text is treated as empty and yields only ``end_id``. Every row is a separate document, even if
    its id is null or duplicated. Other columns are ignored. The ``tokenizers`` JSON file is broadcast.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoder_cls = (
        CachedWordEncoder
        if _is_plain_byte_level(json.loads(tokenizer_broadcast.value))
        else TextEncoder
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches, 1 << 20):
            encoder = encoder or encoder_cls(tokenizer_broadcast.value)
            ids, counts = encoder.encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, np.cumsum(counts), end_id),
                counts + 1,
                capacity,
            )

    return select_id_and_text(docs).mapInArrow(tokenize_partition, PIECE_SCHEMA)


class TextEncoder:
    """Encodes one text at a time. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Each task has a single core, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model and would leak worker memory with every task.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        encoded = [self._ids([text or ""]) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
            map(len, encoded), np.int64
        )

    def _ids(self, segments: list[str]) -> list[int]:
        """Encode each segment independently and return the concatenated ids, without computing offsets."""
        return self.tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )[0].ids


class CachedWordEncoder(TextEncoder):
    """Caches a byte-level tokenizer's output per word. Gives the same ids as ``TextEncoder`` several times faster."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, offsets = get_text_buffers(texts)
        is_boundary = _is_safe_boundary(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        hashes = hash_ranges(data, boundaries[:-1], boundaries[1:])
        unique_indices, inverse = distinct(hashes)
        cache_indices = self._entries(
            hashes[unique_indices],
            data,
            boundaries[unique_indices],
            boundaries[unique_indices + 1],
        )
        token_starts = self.firsts[cache_indices][inverse]
        counts = self.counts[cache_indices][inverse]
        text_token_offsets = np.append(0, np.cumsum(counts))[
            np.searchsorted(boundaries, offsets)
        ]
        return self.ids[concat_ranges(token_starts, counts)], np.diff(
            text_token_offsets
        )

    def _entries(
        self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        order = np.argsort(hashes)
        positions = self.hashes.searchsorted(hashes[order])
        is_miss = positions == self.hashes.searchsorted(hashes[order], side="right")
        miss_indices = order[is_miss]
        ids, token_starts = self._encode_words(
            data, starts[miss_indices], ends[miss_indices]
        )
        self.hashes = np.insert(self.hashes, positions[is_miss], hashes[miss_indices])
        self.firsts = np.insert(
            self.firsts, positions[is_miss], len(self.ids) + token_starts
        )
        self.counts = np.insert(
            self.counts, positions[is_miss], np.diff(token_starts, append=len(ids))
        )
        self.ids = np.append(self.ids, ids)
        cache_indices = np.empty(len(hashes), np.int64)
        cache_indices[order] = positions + np.cumsum(is_miss) - is_miss
        return cache_indices

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and each word's starting token offset, derived from token byte lengths.

        The words are concatenated and pre-split only where the tokenizer might not split them itself.
        """
        word_bytes = data[concat_ranges(starts, ends - starts)]
        offsets = np.append(0, np.cumsum(ends - starts))
        needs_split = ~_is_safe_boundary(word_bytes)[offsets]
        needs_split[::WORDS_PER_CALL] = needs_split[-1] = True
        text = word_bytes.tobytes()
        split_indices = np.flatnonzero(needs_split)
        segments = [
            text[start:end].decode()
            for start, end in pairwise(offsets[split_indices].tolist())
        ]
        batch_ranges = pairwise(
            [*np.flatnonzero(split_indices[:-1] % WORDS_PER_CALL == 0), len(segments)]
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(segments[first:end]) for first, end in batch_ranges
            ),
            ID_TYPE,
        )
        return ids, np.cumsum(self.token_bytes[ids]).searchsorted(
            offsets[:-1], side="right"
        )

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, ID_TYPE)
        self.firsts, self.counts = np.empty((2, 0), np.int32)


def _is_plain_byte_level(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer splits unmodified text by the byte-level regex, as ``_is_safe_boundary`` assumes."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    return (
        not tokenizer_config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch(r"[\w<|/>\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in tokenizer_config.get("added_tokens") or []
        )
    )


def _is_safe_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the byte-level regex always splits and pre-splitting affects no other split."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | is_newline)[1:] | is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = (ends - capacity).clip(min=0)
    offsets = (np.append(0, np.cumsum(ends - starts)) * ID_TYPE.itemsize).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )
