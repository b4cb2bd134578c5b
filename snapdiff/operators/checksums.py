"""Per-group checksums for locating differences between two tables without shuffling their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import column, get_typed_columns
from snapdiff.functions.digest import fingerprint
from snapdiff.operators.alignment import conform_to_schema


def key_range(key: str, width: int) -> Column:
    """Floor-divide an integer key by ``width``. Unlike ``/``, this is exact for all 64-bit keys."""
    return F.call_function("div", column(key), F.lit(width)) - (
        column(key) % width < 0
    ).cast("int")


def compare_checksums(prev: DataFrame, curr: DataFrame, group_key: Column) -> DataFrame:
    """Return both tables' row counts and checksums per group, along with a ``differs`` flag.

    ``group_key`` must be a named column, and nulls form their own group. Checksums are derived from the sum of
    the row fingerprints. A sum is order-independent, is partially aggregated before the shuffle and, unlike XOR,
    does not cancel out duplicate rows.
    """
    digest = fingerprint(get_typed_columns(curr, curr.columns))
    prev_digests = conform_to_schema(prev, curr.schema).select(
        group_key, digest.alias("__prev")
    )
    digests = prev_digests.unionByName(
        curr.select(group_key, digest.alias("__curr")), allowMissingColumns=True
    )
    checksums = digests.groupBy(column(digests.columns[0])).agg(
        F.count("__prev").alias("prev_rows"),
        F.count("__curr").alias("curr_rows"),
        _checksum(F.col("__prev")).alias("prev_checksum"),
        _checksum(F.col("__curr")).alias("curr_checksum"),
    )
    return checksums.withColumn(
        "differs", F.col("prev_checksum") != F.col("curr_checksum")
    )


def _checksum(digest: Column) -> Column:
    sums = [F.sum(digest[half].cast("decimal(28, 0)")) for half in ("high", "low")]
    return F.sha2(F.concat_ws(":", F.count(digest), *sums), 256)
