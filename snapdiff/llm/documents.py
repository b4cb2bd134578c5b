"""Filter and deduplicate documents using a join key that handles null and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import hashable_columns
from snapdiff.llm.batches import sanitize_utf8
from snapdiff.operators.skew import size_aware_lookup_join
from snapdiff.sources.scratch import materialize, materialize_and_count

DOCUMENT_KEY = "document"


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``. The struct is never null, so joins are null-safe."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        sanitize_utf8()
    ).alias("text_hash")
    return F.struct(*fields).alias(DOCUMENT_KEY)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in ``excluded_keys``. Text is shuffled only if the key set is too large to broadcast."""
    return _filter_by_keys(
        docs, materialize(excluded_keys.select(DOCUMENT_KEY).distinct()), "left_anti"
    )


def deduplicate_documents(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep only the row with the smallest hash for each key in ``duplicate_keys``. Other rows are unaffected."""
    keys, num_keys = materialize_and_count(duplicate_keys.select(DOCUMENT_KEY))
    if not num_keys:
        return docs
    canonical_row = F.min_by(F.struct("*"), F.xxhash64(*hashable_columns(docs))).alias(
        "row"
    )
    deduplicated = (
        _filter_by_keys(docs, keys, "left_semi")
        .groupBy(document_key())
        .agg(canonical_row)
    )
    return _filter_by_keys(docs, keys, "left_anti").union(deduplicated.select("row.*"))


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return size_aware_lookup_join(keyed_docs, keys, [DOCUMENT_KEY], how).select("row.*")
