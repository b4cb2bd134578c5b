"""Low-cost approximate change statistics based on sampling and mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import (
    column,
    has_non_null_key,
    columns_except,
    pack_struct,
    quote_names,
    get_typed_columns,
)
from snapdiff.functions.digest import fingerprint
from snapdiff.labels import DELETE, FLAG, INSERT, UNCHANGED, UPDATE, flag_counts
from snapdiff.operators.alignment import align_schemas
from snapdiff.operators.archive import SNAPSHOT_DATE, Archive
from snapdiff.operators.sizing import ROW_OVERHEAD_BYTES
from snapdiff.operators.tally import key_flags
from snapdiff.session import broadcast_bytes, shuffle_partitions

# A theta sketch keeps 2^14 hashes (128 KiB), for a standard error of 0.8%.
THETA_SIZE_BITS = 14
# Four keys per 64-bit word and six bits per key give a Bloom filter false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6
# Partial sketches from the scan tasks are first merged across this many tasks rather than in a single one.
SKETCH_SHARDS = 64
DATES_PER_BLOCK = 16

_SHARD = "__shard"


def sampled_change_counts(
    prev: DataFrame, curr: DataFrame, keys: Sequence[str], one_in: int
) -> DataFrame:
    """Estimate key counts per change type by sampling one in ``one_in`` keys, based only on the key hash."""
    samples = [
        side.rows.filter(F.xxhash64(*side.keys.values()) % one_in == 0)
        for side in align_schemas(prev, curr, keys)
    ]
    flags = [INSERT, UPDATE, DELETE, UNCHANGED]
    counts = key_flags(*samples, keys).agg(*flag_counts(*flags)).toDF(*flags)
    return counts.unpivot([], flags, FLAG, "sampled_ids").withColumn(
        "estimated_ids", F.col("sampled_ids") * one_in
    )


def heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find heavy hitters: all keys with at least ``share`` of the non-null-key rows, and none with under half that.

    The error in ``estimated_rows`` is less than ``share * total_rows / 4``. No input rows are shuffled,
    only one frequent-items sketch per task and one fixed-length list per shard.
    """
    k = math.ceil(5 / share)
    top_k = F.call_function("approx_top_k", column(key), F.lit(k), F.lit(4 * k))
    shards = (
        _with_shard_id(df.filter(has_non_null_key([key])))
        .groupBy(_SHARD)
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
    )
    return (
        shards.selectExpr(
            "flatten(collect_list(top)) AS top", "sum(rows) AS total_rows"
        )
        .selectExpr("inline(top)", "total_rows")
        .groupBy("item", "total_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
        .select(F.col("item").alias(key), "estimated_rows", "total_rows")
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Build a Bloom filter of the non-null keys, returning a (``word``, ``bits``) table and its number of words.

    The filter is a distributed table, so it scales with the key count and never has to fit on one machine.
    """
    non_null_rows = df.filter(has_non_null_key(keys))
    num_words = (
        non_null_rows.agg(
            F.approx_count_distinct(F.xxhash64(*quote_names(keys)))
        ).first()[0]
        // KEYS_PER_WORD
        + 1
    )
    return (
        non_null_rows.groupBy(_bloom_word_index(keys, num_words)).agg(
            F.bit_or(_bloom_bit_mask(keys)).alias("bits")
        ),
        num_words,
    )


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Return the distinct non-null keys, with ``surely_new`` set if a key is definitely absent from the filter.

    The filter comes from :func:`build_bloom_filter`. The keys are shuffled once. A filter too large to broadcast
    has few keys per word, so grouping by word both deduplicates the keys and partitions them for the join.
    """
    probes = df.filter(has_non_null_key(keys)).select(
        pack_struct(keys).alias("__key"), _bloom_word_index(keys, num_words)
    )
    if num_words * ROW_OVERHEAD_BYTES <= broadcast_bytes(df.sparkSession):
        joined = (
            probes.select("__key.*", "word")
            .distinct()
            .join(F.broadcast(bloom_filter), "word", "left")
        )
    else:
        keys_by_word = probes.groupBy("word").agg(
            F.collect_set("__key").alias("__keys")
        )
        joined = keys_by_word.join(bloom_filter, "word", "left").select(
            F.inline("__keys"), "bits"
        )
    unset_bits = _bloom_bit_mask(keys).bitwiseAND(F.bitwise_not(F.zeroifnull("bits")))
    return joined.select(*quote_names(keys), (unset_bits != 0).alias("surely_new"))


def snapshot_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build two theta sketches for each snapshot in an archive: one of its keys and one of its full rows."""
    row_hash = fingerprint(get_typed_columns(df, columns_except(df, [SNAPSHOT_DATE])))[
        "high"
    ]
    sketch_cols = ["key_sketch", "row_sketch"]
    hashed = df.select(SNAPSHOT_DATE, F.xxhash64(*quote_names(keys)), row_hash).toDF(
        SNAPSHOT_DATE, *sketch_cols
    )
    shards = _with_shard_id(hashed).groupBy(SNAPSHOT_DATE, _SHARD)
    partial = shards.agg(
        *(F.theta_sketch_agg(name, THETA_SIZE_BITS).alias(name) for name in sketch_cols)
    )
    return partial.groupBy(SNAPSHOT_DATE).agg(
        *(F.theta_union_agg(name, THETA_SIZE_BITS).alias(name) for name in sketch_cols)
    )


def snapshot_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the total, shared and unchanged key counts for every pair of snapshots, using only their sketches.

    Snapshot dates are grouped into blocks and each task compares a pair of blocks, so a sketch is shuffled once
    per block it is compared with rather than once per snapshot.
    """
    archive = Archive(sketches, [SNAPSHOT_DATE])
    block_id = F.floor(
        (F.array_position(archive.calendar, F.col(SNAPSHOT_DATE)) - 1) / DATES_PER_BLOCK
    )
    last_block_id = F.lit((len(archive.dates) - 1) // DATES_PER_BLOCK)
    join_keys = ["older_block", "newer_block"]
    num_partitions = shuffle_partitions(sketches.sparkSession)
    older = sketches.select(
        block_id, F.explode(F.sequence(block_id, last_block_id)), "*"
    )
    newer = sketches.select(F.explode(F.sequence(F.lit(0), block_id)), block_id, "*")
    older = older.toDF(
        *join_keys, "older_date", "older_keys", "older_rows"
    ).repartition(num_partitions, *join_keys)
    newer = newer.toDF(
        *join_keys, "newer_date", "newer_keys", "newer_rows"
    ).repartition(num_partitions, *join_keys)
    pairs = older.join(newer.hint("merge"), join_keys).filter("older_date < newer_date")
    return pairs.select(
        "older_date",
        "newer_date",
        F.theta_sketch_estimate(
            F.theta_union("older_keys", "newer_keys", THETA_SIZE_BITS)
        ).alias("all_ids"),
        F.theta_sketch_estimate(F.theta_intersection("older_keys", "newer_keys")).alias(
            "shared_ids"
        ),
        F.theta_sketch_estimate(F.theta_intersection("older_rows", "newer_rows")).alias(
            "unchanged_ids"
        ),
    )


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_SHARD, F.spark_partition_id() % SKETCH_SHARDS)


def _bloom_hash(seed: int, keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that a stored filter remains valid when an integer key type is widened."""
    return F.xxhash64(F.lit(seed), *(column(key).cast("string") for key in keys))


def _bloom_word_index(keys: Sequence[str], num_words: int) -> Column:
    return F.pmod(_bloom_hash(1, keys), num_words).alias("word")


def _bloom_bit_mask(keys: Sequence[str]) -> Column:
    """Build a key's bit mask within its word. Each bit position is taken from six bits of a second hash."""
    key_hash = _bloom_hash(2, keys)
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
