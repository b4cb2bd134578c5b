"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes, and a chunk ends where it falls below a threshold.
Boundaries depend only on local content, so an insertion affects only nearby chunks. With normalized
chunking (Xia et al., 2016), a boundary is four times less likely than the base rate before the normal size
and four times more likely after it. A fingerprint is the set of chunk digests, each with its chunk's length.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    build_list_array,
    find_run_starts,
    get_text_buffers,
    make_text_udf,
)
from snapdiff.llm.hashing import hash_ranges, mix64

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_HASH_BITS = 16
GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)
# Sets the minimum and maximum chunk size relative to the normal size, and scales the boundary probability.
CHUNK_SIZE_FACTOR = 4
# Each fingerprint entry packs a 48-bit digest followed by a 16-bit chunk length.
LENGTH_MASK = 0xFFFF


def fingerprint(text: Column | str, normal_bytes: int = 64) -> Column:
    """Compute the fingerprint of a full text as a sorted array of longs. Null or empty text gives an empty array."""
    if (
        not CHUNK_SIZE_FACTOR * GEAR_HASH_BITS
        <= normal_bytes
        <= LENGTH_MASK // CHUNK_SIZE_FACTOR
    ):
        raise ValueError(
            f"normal_bytes must be between {CHUNK_SIZE_FACTOR * GEAR_HASH_BITS} and {LENGTH_MASK // CHUNK_SIZE_FACTOR}"
        )
    return make_text_udf(partial(_compute_fingerprints, normal_bytes), "array<long>")(
        text
    )


def with_fingerprints(docs: DataFrame, normal_bytes: int = 64) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``.

    All rows are preserved. Fingerprints depend only on the full, untruncated text, so ids may be null or duplicated and
    equal texts get equal fingerprints. Null or empty text gets an empty fingerprint. Empty input yields empty output.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(F.col("text").cast("string"), normal_bytes)
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of the ``query`` fingerprint's bytes in chunks shared with ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(
        _sum_chunk_bytes(F.array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, normal: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of every chunk in the texts delimited by ``offsets``. Vectorized across texts."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1 << step for step in range(GEAR_HASH_BITS.bit_length() - 1)):
        hashes[shift:] += hashes[:-shift] << shift
    base_threshold = (1 << GEAR_HASH_BITS) // normal
    loose = np.flatnonzero(hashes < base_threshold * CHUNK_SIZE_FACTOR)
    strict = loose[hashes[loose] < base_threshold // CHUNK_SIZE_FACTOR]
    loose_ends, strict_ends = (
        np.append(indices + 1, len(data) + CHUNK_SIZE_FACTOR * normal)
        for indices in (loose, strict)
    )

    starts = offsets[:-1]
    text_ends = offsets[1:]
    boundaries = [offsets[-1:]]
    while (is_active := starts < text_ends).any():
        starts = starts[is_active]
        text_ends = text_ends[is_active]
        boundaries.append(starts)
        strict_cut = strict_ends[
            strict_ends.searchsorted(starts + normal // CHUNK_SIZE_FACTOR)
        ]
        loose_cut = np.minimum(
            loose_ends[loose_ends.searchsorted(starts + normal)],
            starts + CHUNK_SIZE_FACTOR * normal,
        )
        starts = np.minimum(strict_cut, loose_cut)
    chunk_offsets = np.sort(np.concatenate(boundaries))
    return chunk_offsets[:-1], chunk_offsets[1:]


def _compute_fingerprints(normal: int, texts: pa.Array) -> pa.Array:
    data, offsets = get_text_buffers(texts)
    starts, ends = find_chunk_boundaries(data, offsets, normal)
    entries = hash_ranges(data, starts, ends).view(np.int64) & ~LENGTH_MASK | (
        ends - starts
    )
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    entries = entries[np.lexsort((entries, row_indices))]
    unique_indices = find_run_starts(row_indices, entries)
    return build_list_array(
        entries[unique_indices], row_indices[unique_indices], len(texts)
    )


def _sum_chunk_bytes(entries: Column) -> Column:
    return F.aggregate(
        entries,
        F.lit(0).cast("long"),
        lambda acc, entry: acc + entry.bitwiseAND(LENGTH_MASK),
    )
