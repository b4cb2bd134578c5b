"""Represent documents as sets of word shingles that are compact enough to join.

Shingles that occur in exactly the same sets are interchangeable in every intersection. They are merged
into one *token*, weighted by the number of merged shingles, and shingles unique to one set are dropped.
The size of an intersection is then the total weight of the shared tokens. Two near-duplicates of any
length reduce to a few tokens each, and the text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    broadcast_model,
    iter_chunks,
    build_list_array,
    find_run_starts,
    build_struct_array,
    make_text_udf,
)
from snapdiff.llm.buckets import (
    estimate_bucket_count,
    assign_buckets,
    coalesce_arrays,
    group_arrays_by_key,
    reduce_buckets,
)
from snapdiff.llm.hashing import hash_windows, mix64, lookup_hashes
from snapdiff.llm.words import tokenize_by_whitespace
from snapdiff.sources.scratch import materialize

# Expected sample count of a shingle whose document frequency is exactly at the hot threshold.
SAMPLED_OCCURRENCES = 20
# Caps the broadcast at 16 MiB. Any shingle beyond the cap accounts for under a millionth of all entries.
MAX_HOT_SHINGLES = 1 << 20


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for each text in a chunk. Identical sets have the same id."""

    shingles: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    set_ids: np.ndarray


class HotShingles(NamedTuple):
    """Sorted shingles that are too frequent for a single bucket, with their estimated document frequencies."""

    shingles: np.ndarray
    frequencies: np.ndarray


def compute_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Compute the shingle set of each ASCII-lowercased text. A text under ``width`` words is a single shingle."""
    words = tokenize_by_whitespace(pc.ascii_lower(texts))
    word_counts = words.counts()
    starts = words.window_starts(width)
    shingles = hash_windows(words.hashes, starts, width)
    doc_indices = words.owners[starts]
    for word_count in range(1, width):
        short_docs = np.flatnonzero(word_counts == word_count)
        if len(short_docs):
            positions = np.searchsorted(doc_indices, short_docs)
            shingles = np.insert(
                shingles,
                positions,
                hash_windows(words.hashes, words.bounds[short_docs], word_count),
            )
            doc_indices = np.insert(doc_indices, positions, short_docs)
    for doc_shingles in np.split(shingles, find_run_starts(doc_indices)):
        doc_shingles.sort()
    unique_indices = find_run_starts(doc_indices, shingles)
    shingles = shingles[unique_indices].view(np.int64)
    doc_indices = doc_indices[unique_indices]
    set_ids = np.zeros(len(word_counts), np.int64)
    np.add.at(set_ids, doc_indices, shingles)
    return ShingleSets(
        shingles,
        doc_indices,
        np.bincount(doc_indices, minlength=len(word_counts)),
        set_ids,
    )


def build_weighted_sets(
    docs: DataFrame, width: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames, mapping documents to shingle sets and distinct sets to weighted tokens.

    The first is ``docs`` with ``text`` replaced by ``set_id`` and ``size``. The second has ``set_id``,
    ``size``, ``token``, ``weight`` and ``frequency`` (the number of sets containing the token).

    A shingle estimated by sampling to occur in at least ``hot_threshold`` documents becomes its own token
    and is never shuffled to a single bucket. Sampling therefore affects how sets are encoded, not their contents.
    """
    get_hot_shingles = broadcast_model(
        docs.sparkSession, _find_hot_shingles(docs, width, hot_threshold)
    )

    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        matches, hot_indices = lookup_hashes(get_hot_shingles().shingles, sets.shingles)
        tokens = build_struct_array(
            token=sets.shingles[matches],
            frequency=get_hot_shingles().frequencies[hot_indices],
        )
        return build_struct_array(
            set_id=sets.set_ids,
            size=sets.sizes,
            hot=build_list_array(tokens, sets.owners[matches], len(texts)),
        )

    summary_udf = make_text_udf(
        summarize_sets,
        "set_id long, size long, hot array<struct<token:long,frequency:long>>",
    )
    doc_sets = materialize(
        docs.withColumn("text", summary_udf("text")).select("*", "text.*").drop("text")
    )
    sets = doc_sets.select("set_id", "size", "hot").dropDuplicates(["set_id"])
    hot_tokens = sets.select("set_id", F.inline("hot"), F.lit(1).alias("weight"))
    merged_tokens = _merge_shingles(
        docs, width, get_hot_shingles, estimate_bucket_count(doc_sets, F.col("size"))
    )
    partial_weights = merged_tokens.unionByName(hot_tokens).repartition("set_id")
    tokens = partial_weights.groupBy("set_id", "token", "frequency").agg(
        F.sum("weight").alias("weight")
    )
    set_sizes = doc_sets.groupBy("set_id").agg(F.max("size").alias("size"))
    return doc_sets.drop("hot"), tokens.join(set_sizes, "set_id")


def _find_hot_shingles(docs: DataFrame, width: int, hot_threshold: int) -> HotShingles:
    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"shingle": compute_shingle_sets(chunk["text"], width).shingles}
            )

    fraction = min(1.0, SAMPLED_OCCURRENCES / hot_threshold)
    counts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    hot_df = (
        counts.filter(F.col("count") >= hot_threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    hot_table = hot_df.toArrow().sort_by("shingle")
    return HotShingles(
        hot_table["shingle"].to_numpy(),
        (hot_table["count"].to_numpy() / fraction).astype(np.int64),
    )


def _merge_shingles(
    docs: DataFrame,
    width: int,
    get_hot_shingles: Callable[[], HotShingles],
    num_buckets: int,
) -> DataFrame:
    """Merge non-hot shingles into tokens. Each bucket emits a partial weight for each of its tokens."""

    def build_entries(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = compute_shingle_sets(chunk["text"], width)
        hot_matches = lookup_hashes(get_hot_shingles().shingles, sets.shingles)[0]
        return (
            np.delete(sets.shingles, hot_matches),
            sets.set_ids[np.delete(sets.owners, hot_matches)],
        )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, set_ids in coalesce_arrays(
            map(build_entries, iter_chunks(batches))
        ):
            yield group_arrays_by_key(
                "bucket",
                assign_buckets(shingles, num_buckets),
                shingles=shingles,
                holders=set_ids,
            )

    bucketed_df = docs.select("text").mapInArrow(
        partition_entries, "bucket long, shingles array<long>, holders array<long>"
    )
    return reduce_buckets(
        bucketed_df,
        _merge_bucket,
        "set_id long, token long, frequency long, weight long",
    )


def _merge_bucket(
    bucket: int, shingles: np.ndarray, holders: np.ndarray
) -> pa.RecordBatch:
    """Hash the set ids (``holders``) of each shared shingle into a token, and count the shingles per token."""
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    matches = lookup_hashes(duplicates[find_run_starts(duplicates)], shingles)[0]
    matches = matches[np.lexsort((holders[matches], shingles[matches]))]
    matches = matches[find_run_starts(shingles[matches], holders[matches])]
    holders = holders[matches]
    group_starts = find_run_starts(shingles[matches])

    frequencies = np.diff(group_starts, append=len(holders))
    tokens = np.add.reduceat(mix64(holders), group_starts).view(np.int64)
    _, unique_indices, counts = np.unique(tokens, return_index=True, return_counts=True)
    weights = np.zeros(len(tokens), np.int64)
    weights[unique_indices] = counts
    columns = {"token": tokens, "frequency": frequencies, "weight": weights}
    batch = pa.record_batch(
        {"set_id": holders}
        | {name: np.repeat(v, frequencies) for name, v in columns.items()}
    )
    return batch.filter(np.repeat((weights > 0) & (frequencies > 1), frequencies))
