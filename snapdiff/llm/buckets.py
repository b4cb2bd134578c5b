"""Hash bucketing for grouping billions of hashes without creating a Spark row for each.

Entries are hash-partitioned into buckets and shuffled as arrays, one row per bucket and chunk. The
bucket count scales with the corpus so that each bucket stays small enough to sort in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import release_memory, find_run_starts

ENTRIES_PER_BUCKET = 1 << 20
MIN_BUCKETS = 128


def estimate_bucket_count(df: DataFrame, entries_per_row: Column) -> int:
    """Estimate the number of buckets from the approximate entry count per row. Triggers one Spark job."""
    total_entries = df.agg(F.sum(entries_per_row)).first()[0] or 0
    return max(MIN_BUCKETS, int(total_entries // ENTRIES_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * num_buckets >> 32).astype(np.int64)


def coalesce_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], min_entries: int = 1 << 19
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of parallel arrays into batches of at least ``min_entries``. The last may be smaller."""
    buffer, num_entries = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_entries += len(chunk[0])
        if num_entries >= min_entries:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_entries = [], 0
    if num_entries:
        yield [np.concatenate(column) for column in zip(*buffer)]


def group_arrays_by_key(
    key_name: str, keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key, collecting each column's values into an array in input order."""
    sort_indices = np.argsort(keys, kind="stable")
    group_starts = find_run_starts(keys[sort_indices])
    offsets = np.append(group_starts, len(keys)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[sort_indices])
        for name, values in columns.items()
    }
    return pa.record_batch({key_name: keys[sort_indices[group_starts]], **arrays})


def reduce_buckets(
    bucketed_df: DataFrame, reducer: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Group by ``bucket``, concatenate each array column, and call ``reducer(bucket, **columns)`` per group."""
    array_cols = [name for name in bucketed_df.columns if name != "bucket"]

    def reduce_group(key, table):
        columns = {
            name: table[name].combine_chunks().flatten().to_numpy()
            for name in array_cols
        }
        reduced = reducer(key[0].as_py(), **columns)
        release_memory()
        return pa.Table.from_batches([reduced])

    return bucketed_df.groupBy("bucket").applyInArrow(reduce_group, schema)
