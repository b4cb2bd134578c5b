"""Bin packing of document pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths, which is all :mod:`snapdiff.llm.patterns` needs to plan the
sequences. The plan reserves positions per length, and the n-th piece of a length is assigned the n-th position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import hashable_columns
from snapdiff.llm.patterns import Pattern, plan_sequences
from snapdiff.llm.tokens import tokenize_to_pieces
from snapdiff.session import shuffle_partitions
from snapdiff.sources.inline import inline_table
from snapdiff.sources.scratch import materialize

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with :func:`tokenize_to_pieces` and assign each piece a ``sequence_id`` and ``offset``.

    A null or empty text yields one piece containing ``end_id``; long texts are split into as many pieces as needed.
    Duplicate rows are packed separately, ids may be null, and other columns are ignored. Pieces of equal
    length are interchangeable and are assigned by hash. Empty input produces empty output.
    """
    return pack_pieces(
        tokenize_to_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0, filled contiguously from offset 0, and never exceed ``capacity``.
    Duplicate rows get separate positions. Null or out-of-range lengths raise ``ValueError``.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    content_hash = F.xxhash64(*hashable_columns(pieces_df))
    sharded_df = materialize(
        pieces_df.select(
            F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
            F.pmod(
                F.hash(content_hash, F.spark_partition_id()),
                shuffle_partitions(pieces_df.sparkSession),
            ).alias("shard"),
            content_hash.alias("content"),
            F.struct("*").alias("row"),
        )
    )
    shard_counts_df = materialize(sharded_df.groupBy("length", "shard").count())
    plan = plan_sequences(
        dict(shard_counts_df.groupBy("length").sum("count").collect()), capacity
    )
    # Safe to broadcast: the plan size depends on the capacity, not on the corpus size.
    placements_df = F.broadcast(
        inline_table(pieces_df.sparkSession, _iter_placements(plan), _PLACEMENT_SCHEMA)
    )

    assigned_df = (
        _rank_within_length(sharded_df, shard_counts_df)
        .join(placements_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``, in offset order."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("parts.doc_id AS doc_ids"),
            F.expr("parts.offset AS offsets"),
        )
    )


def _rank_within_length(sharded_df: DataFrame, shard_counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Ranks are computed per shard to avoid skew from a dominant length."""
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets_df = shard_counts_df.select(
        "length", "shard", shard_offset.alias("before")
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("content")
    )
    return sharded_df.join(shard_offsets_df, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard - 1
    )


def _iter_placements(plan: dict[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and distinct length, mapping a rank range to its starting sequence and offset."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + copies * num_sequences,
            )
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += num_sequences
