"""Deduplicate passages across a corpus using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value. For any two
positions, some common shift smaller than the period therefore moves both onto cover positions (Burkhardt
and Kärkkäinen, 2003). An *anchor* is the run of ``window - period + 1`` words starting at a cover position
in a document. Two identical windows must share an anchor at the same offset, which gives the algorithm:

1. Shuffle the anchors (about three per ten words) and keep those that occur more than once.
2. Extend each shared anchor to the windows containing it, and find the first document for each window.
3. Remove the windows that already occur in an earlier document or earlier in the same document.

Occurrences are never compared pairwise, so the cost is linear in the number of copies of a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    iter_chunks,
    select_id_and_text,
    build_list_array,
    find_run_starts,
    build_struct_array,
)
from snapdiff.llm.buckets import (
    estimate_bucket_count,
    assign_buckets,
    coalesce_arrays,
    group_arrays_by_key,
    reduce_buckets,
)
from snapdiff.llm.hashing import hash_windows, mix64, lookup_hashes
from snapdiff.llm.words import TokenizedWords, tokenize_by_whitespace
from snapdiff.operators.skew import find_hot_keys, lookup_join

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
# Rough estimate used to choose the number of buckets.
BYTES_PER_WORD = 7

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays with one element per occurrence: bucketing hash, key within the bucket, and ``doc_id``."""


class AnchorConfig(NamedTuple):
    """Window length in words, plus the period and difference cover that determine anchor positions."""

    window: int
    period: int
    cover: list[int]

    @property
    def width(self) -> int:
        """Maximum anchor length that fits in a window for every shift smaller than the period."""
        return self.window - self.period + 1


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences take every value modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best_residue = max(
            range(period), key=lambda residue: len(get_new_differences(residue))
        )
        uncovered -= get_new_differences(best_residue)
        cover.append(best_residue)
    return sorted(cover)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace. Occurrences are ordered by ``doc_id``, then by position in the
    text. ``period`` only affects performance: a longer period gives fewer but shorter anchors.

    Returns one row per input row (none for empty input) with ``doc_id``, the remaining ``text`` with its
    whitespace preserved, ``n_words``, ``n_removed`` and the ``removed`` word index ranges. Other columns
    are ignored. Texts are never truncated; null and empty texts are returned unchanged with zero words.
    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded from
    the ordering: they are left unchanged and cause no removals in other rows.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window")
    config = AnchorConfig(window, period, difference_cover(period))
    docs = select_id_and_text(docs)
    num_buckets = estimate_bucket_count(docs, F.octet_length("text") / BYTES_PER_WORD)
    hot_keys = find_hot_keys(docs, ["doc_id"])

    shared_anchors = _find_flagged_keys(
        docs, partial(_build_anchor_entries, config), _is_duplicated, "int", num_buckets
    )
    anchored_docs = lookup_join(
        docs, shared_anchors.toDF("doc_id", "shared_anchors"), ["doc_id"], hot=hot_keys
    )
    seen_windows = _find_flagged_keys(
        anchored_docs,
        partial(_build_window_entries, config),
        _has_earlier_occurrence,
        "long",
        num_buckets,
    )
    flagged_docs = lookup_join(
        anchored_docs,
        seen_windows.toDF("doc_id", "seen_windows"),
        ["doc_id"],
        hot=hot_keys,
    )
    return flagged_docs.mapInArrow(
        lambda batches: (
            _remove_passages_from_chunk(config, chunk) for chunk in iter_chunks(batches)
        ),
        RESULT_SCHEMA,
    )


def _find_flagged_keys(
    docs: DataFrame,
    build_entries: Callable[[pa.RecordBatch], Entries],
    rule: Callable,
    key_type: str,
    num_buckets: int,
) -> DataFrame:
    """Return the keys flagged for each ``doc_id``, evaluating ``rule`` over all entries with the same key.

    The rule must be monotonic: an entry flagged in a subset is also flagged in the full dataset. Each task
    can then apply it map-side and send only the first entry per key to that key's bucket. Entries flagged
    map-side go to negative buckets, partitioned by document, so a hot key never skews a single bucket.
    """

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        valid_chunks = (
            chunk.filter(chunk["doc_id"].is_valid()) for chunk in iter_chunks(batches)
        )
        for bucket_hashes, keys, ids in coalesce_arrays(
            map(build_entries, valid_chunks)
        ):
            is_flagged, is_first = _apply_rule(rule, bucket_hashes, ids)
            yield group_arrays_by_key(
                "bucket",
                assign_buckets(bucket_hashes[is_first], num_buckets),
                keys=keys[is_first],
                ids=ids[is_first],
            )
            yield group_arrays_by_key(
                "bucket",
                ~assign_buckets(mix64(ids[is_flagged]), num_buckets),
                keys=keys[is_flagged],
                ids=ids[is_flagged],
            )

    def select_flagged_entries(
        bucket: int, keys: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        flagged = slice(None) if bucket < 0 else _apply_rule(rule, keys, ids)[0]
        return group_arrays_by_key("doc_id", ids[flagged], keys=keys[flagged])

    # Sort for determinism, so a retried task flags the same entries map-side.
    sorted_df = docs.sortWithinPartitions("doc_id", "text")
    bucketed_df = sorted_df.mapInArrow(
        partition_entries, f"bucket long, keys array<{key_type}>, ids array<long>"
    )
    flagged_df = reduce_buckets(
        bucketed_df, select_flagged_entries, f"doc_id long, keys array<{key_type}>"
    )
    return flagged_df.groupBy("doc_id").agg(F.flatten(F.collect_set("keys")))


def _apply_rule(
    rule: Callable, keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the entries flagged by ``rule``, and one entry with the lowest position per key."""
    order = np.argsort(keys)
    group_starts = find_run_starts(keys[order])
    positions = positions[order]
    group_sizes = np.diff(group_starts, append=len(keys))
    is_later = positions > np.repeat(
        np.minimum.reduceat(positions, group_starts), group_sizes
    )
    earliest_indices = order[~is_later]
    is_flagged, is_first = np.zeros((2, len(keys)), bool)
    is_flagged[order] = rule(np.repeat(group_sizes, group_sizes), is_later)
    is_first[earliest_indices[find_run_starts(keys[earliest_indices])]] = True
    return is_flagged, is_first


def _is_duplicated(occurrences: np.ndarray, is_later: np.ndarray) -> np.ndarray:
    return occurrences > 1


def _has_earlier_occurrence(
    occurrences: np.ndarray, is_later: np.ndarray
) -> np.ndarray:
    return is_later


def _find_anchors(
    config: AnchorConfig, words: TokenizedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of each anchor."""
    starts = words.window_starts(config.width)
    in_cover = np.isin(np.arange(config.period), config.cover)
    starts = starts[
        in_cover[(starts - words.bounds[words.owners[starts]]) % config.period]
    ]
    return starts, hash_windows(words.hashes, starts, config.width)


def _build_anchor_entries(config: AnchorConfig, chunk: pa.RecordBatch) -> Entries:
    """Build one entry per anchor. 32-bit keys suffice, since a collision only extends an anchor unnecessarily."""
    words = tokenize_by_whitespace(chunk["text"])
    starts, hashes = _find_anchors(config, words)
    return (
        hashes,
        hashes.astype(np.int32),
        chunk["doc_id"].to_numpy()[words.owners[starts]],
    )


def _extend_anchors(
    config: AnchorConfig, words: TokenizedWords, shared_anchors: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and key of each window that contains a shared anchor."""
    anchor_starts, hashes = _find_anchors(config, words)
    shared_starts = anchor_starts[
        _find_listed_keys(
            shared_anchors, words.owners[anchor_starts], hashes.astype(np.int32)
        )
    ]
    has_shared_anchor = _build_range_mask(
        (shared_starts - config.period + 1).clip(min=0),
        shared_starts + 1,
        len(words.hashes),
    )
    starts = words.window_starts(config.window)
    starts = starts[has_shared_anchor[starts]]
    return starts, hash_windows(words.hashes, starts, config.window).view(np.int64)


def _build_window_entries(config: AnchorConfig, chunk: pa.RecordBatch) -> Entries:
    """Build one entry per window that contains a shared anchor.

    The bucket and key use independent hashes, so the collision probability per window stays near 1e-13 at any scale.
    """
    chunk = chunk.filter(chunk["shared_anchors"].is_valid())
    words = tokenize_by_whitespace(chunk["text"])
    starts, keys = _extend_anchors(config, words, chunk["shared_anchors"])
    bucket_hashes = hash_windows(words.hashes, starts, config.window, seed=1)
    return bucket_hashes, keys, chunk["doc_id"].to_numpy()[words.owners[starts]]


def _remove_passages_from_chunk(
    config: AnchorConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = tokenize_by_whitespace(chunk["text"])
    starts, keys = _extend_anchors(config, words, chunk["shared_anchors"])
    is_duplicate = _apply_rule(
        _has_earlier_occurrence,
        _scope_keys_by_document(words.owners[starts], keys),
        starts,
    )[0]
    is_duplicate[
        _find_listed_keys(chunk["seen_windows"], words.owners[starts], keys)
    ] = True
    is_removed = _build_range_mask(
        starts[is_duplicate], starts[is_duplicate] + config.window, len(words.hashes)
    )

    boundaries = np.append(find_run_starts(is_removed, words.owners), len(is_removed))
    removed_runs = np.flatnonzero(is_removed[boundaries[:-1]])
    run_starts = boundaries[removed_runs]
    run_ends = boundaries[removed_runs + 1]
    doc_indices = words.owners[boundaries[removed_runs]]
    removed_ranges = build_struct_array(
        start=run_starts - words.bounds[doc_indices],
        end=run_ends - words.bounds[doc_indices],
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": pc.if_else(
                chunk["text"].is_valid(),
                _remove_word_ranges(words, run_starts, run_ends),
                None,
            ),
            "n_words": words.counts(),
            "n_removed": np.bincount(
                words.owners[is_removed], minlength=chunk.num_rows
            ),
            "removed": build_list_array(removed_ranges, doc_indices, chunk.num_rows),
        }
    )


def _remove_word_ranges(
    words: TokenizedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.units))[ends],
        words.text_offsets[words.owners[starts] + 1],
    )
    remaining_bytes = np.concatenate(
        [
            words.units[a:b]
            for a, b in zip([0, *byte_ends], [*byte_starts, len(words.units)])
        ]
    )
    offset_shifts = np.append(0, np.cumsum(byte_ends - byte_starts))[
        np.searchsorted(byte_starts, words.text_offsets)
    ]
    offsets = (words.text_offsets - offset_shifts).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(remaining_bytes)
    )


def _find_listed_keys(
    key_lists: pa.ListArray, doc_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys that appear in their document's key list."""
    listed_keys = _scope_keys_by_document(
        pc.list_parent_indices(key_lists).to_numpy(), key_lists.flatten().to_numpy()
    )
    return lookup_hashes(
        np.sort(listed_keys), _scope_keys_by_document(doc_indices, keys)
    )[0]


def _scope_keys_by_document(doc_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine each key with a hash of its document index so keys only match within a document."""
    return mix64(doc_indices).view(np.int64) + keys


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )
