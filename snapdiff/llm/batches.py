"""Utilities for passing text and models to Python tasks in memory-bounded chunks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target bytes of text per chunk. A longer text forms its own chunk and is never split.
CHUNK_BYTES = 1 << 19

# Spark config key for the maximum Arrow batch size, and a value suited to chunked processing.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20

Model = TypeVar("Model", bound=tuple)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap, and text data easily fills Spark's default of 64 MiB.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SMALL_BATCH_BYTES)


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_utf8().alias("text")
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers. Text i spans ``offsets[i]:offsets[i + 1]``; nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        if batch.num_rows:
            text_offsets = get_text_buffers(batch["text"])[1][:-1]
            for start_row, end_row in pairwise(
                [*find_run_starts(text_offsets // size), batch.num_rows]
            ):
                yield batch.slice(start_row, end_row - start_row)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and Arrow and NumPy each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. Its first argument must be the text column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in iter_chunks([batch])]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a named tuple of arrays and return a getter for tasks to call."""
    model_cls = type(model)
    broadcast_fields = spark.sparkContext.broadcast(tuple(model))
    return lambda: model_cls(*broadcast_fields.value)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row, from 0 to ``num_rows - 1``. ``row_indices`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
