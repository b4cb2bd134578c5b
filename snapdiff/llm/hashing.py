"""Vectorized 64-bit hashing of the byte ranges and word windows in a chunk."""

from __future__ import annotations

import numpy as np
import xxhash

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Ranges longer than this many bytes are rare and are hashed individually.
_LONG_RANGE_THRESHOLD = 256
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, an integer bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` for each range. Vectorized across ranges, reading eight bytes per iteration."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    for i in np.flatnonzero(lengths > _LONG_RANGE_THRESHOLD):
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    active = np.flatnonzero(lengths <= _LONG_RANGE_THRESHOLD)
    offset = 0
    while len(active):
        remaining = lengths[active] - offset
        hashes[active] = mix64(
            hashes[active]
            ^ (
                u64_view[starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        active, offset = active[remaining > 8], offset + 8
    return hashes


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash ``hashes[start:start + width]`` for each start. Different seeds give uncorrelated hashes."""
    base = mix64(np.array([seed + 1]))[0] << 3 | 3
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined *= base
        combined += hashes[offset:][starts]
    return mix64(combined)


def lookup_hashes(
    sorted_keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return match indices into ``hashes`` and ``sorted_keys``. A bitmap lets most misses skip the binary search."""
    mask = (1 << min(22, len(sorted_keys).bit_length() + 5)) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[sorted_keys & mask] = True
    candidate_indices = np.flatnonzero(bitmap[hashes & mask])
    key_indices = np.searchsorted(sorted_keys, hashes[candidate_indices]).clip(
        max=len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == hashes[candidate_indices]
    return candidate_indices[is_match], key_indices[is_match]
