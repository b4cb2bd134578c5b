"""Row digests: hash many columns into one value so that only the digest has to be shuffled or stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import TypedColumn, get_typed_columns
from snapdiff.functions.equality import (
    serialize_values,
    null_safe_hash_inputs,
    to_plain_text,
)
from snapdiff.labels import ROW_HASH

# Internal column that holds the row digest.
DIGEST_COLUMN = "__digest"

# Field separator and null placeholder for the delimited digest format.
SEPARATOR = "|"
NULL_TEXT = "__NULL__"


def fingerprint(values: Iterable[TypedColumn]) -> Column:
    """Return a 128-bit digest as a struct of two differently seeded xxHash64 values, ``high`` and ``low``.

    Avoiding string serialization makes this much cheaper than SHA-256. It is non-cryptographic, so it
    protects against accidental collisions but not deliberate ones.
    """
    inputs = null_safe_hash_inputs(values)
    return F.struct(
        F.xxhash64(F.lit(1), *inputs).alias("high"),
        F.xxhash64(F.lit(2), *inputs).alias("low"),
    )


def unique_fingerprint_or_null(digest: Column) -> Column:
    """Aggregate a group to the fingerprint shared by all its rows, or null if they differ.

    Comparing min and max takes four values per group, whereas a distinct count would need an extra shuffle.
    """
    high, low = digest["high"], digest["low"]
    min_digest, max_digest = (
        F.struct(agg(high).alias("high"), agg(low).alias("low"))
        for agg in (F.min, F.max)
    )
    return F.when(min_digest == max_digest, min_digest)


def sha256_digest(values: Iterable[TypedColumn]) -> Column:
    """Return the 32-byte SHA-256 of an unambiguous serialization, for untrusted sources that could craft collisions."""
    return F.unhex(F.sha2(serialize_values(values), 256))


def delimited_text(values: Iterable[TypedColumn]) -> Column:
    """Concatenate the values with ``SEPARATOR``, without escaping."""
    return F.array_join(
        F.array(*map(to_plain_text, values)).cast("array<string>"), SEPARATOR, NULL_TEXT
    )


def delimited_digest(values: Iterable[TypedColumn]) -> Column:
    """Return the SHA-256 of the delimited text as 64 hex digits, for compatibility with digests stored in that format.

    Digests collide when text shifts across a separator, and null is indistinguishable from a literal ``NULL_TEXT``.
    """
    return F.sha2(delimited_text(values), 256)


DIGEST_FUNCTIONS: dict[str, Callable[[Iterable[TypedColumn]], Column]] = {
    "xxhash": fingerprint,
    "sha256": sha256_digest,
    "delimited": delimited_digest,
    "exact": serialize_values,
}


def get_digest_function(name: str) -> Callable[[Iterable[TypedColumn]], Column]:
    """Look up a digest function by name. ``exact`` serializes the whole row unambiguously instead of hashing it."""
    if name not in DIGEST_FUNCTIONS:
        raise ValueError(
            f"unknown digest {name!r}; choose one of {sorted(DIGEST_FUNCTIONS)}"
        )
    return DIGEST_FUNCTIONS[name]


def with_row_digest(
    df: DataFrame,
    columns: Sequence[str],
    name: str = ROW_HASH,
    digest: str = "delimited",
) -> DataFrame:
    """Add a column with the digest of ``columns``, computed in the given order."""
    return df.withColumn(
        name, get_digest_function(digest)(get_typed_columns(df, columns))
    )


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the internal ``DIGEST_COLUMN`` with the fingerprint of ``columns``."""
    return with_row_digest(df, columns, DIGEST_COLUMN, "xxhash")
