"""Predefined queries that run each operator over a full corpus. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.batches import limit_arrow_batch_size
from snapdiff.llm.decontamination import find_contamination
from snapdiff.llm.jaccard_join import find_near_duplicate_groups
from snapdiff.llm.language_id import identify_languages, train_language_model
from snapdiff.llm.packing import pack_pieces
from snapdiff.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from snapdiff.llm.secret_examples import generate_synthetic_findings
from snapdiff.llm.secret_scan import (
    SecretModel,
    build_corpus_dictionary,
    scan_secrets,
    train_secret_model,
)
from snapdiff.llm.substring_dedup import remove_repeated_passages
from snapdiff.llm.tokens import tokenize_to_pieces
from snapdiff.llm.toxicity import score_toxicity, train_toxicity_model
from snapdiff.llm.warc import read_archive, write_archive
from snapdiff.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name. Also limits the session's Arrow batch size to keep text batches small."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def bootstrap_secret_model(docs: DataFrame) -> SecretModel:
    """Train a secret classifier on synthetic data, for a corpus that has no triaged findings yet."""
    dictionary = build_corpus_dictionary(docs)
    return train_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count and the locations of secrets confirmed by the classifier."""
    docs = table(spark, data_dir, "documents")
    return scan_secrets(docs, bootstrap_secret_model(docs), path="source").select(
        "doc_id",
        "secret_scan.n_candidates",
        F.size("secret_scan.secrets").cast("long").alias("n_secrets"),
        "secret_scan.secrets",
        F.sha2(F.coalesce("secret_scan.redacted", "text"), 256).alias(
            "redacted_sha256"
        ),
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a model trained on the full corpus."""
    docs = table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs)).select(
        "doc_id", "pseudo_likelihood.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and a hash of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    deduplicated_df = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contamination by finding the benchmark items contained in each document."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document- and span-level languages. A quarter of the documents are held out from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = F.coalesce(F.octet_length("payload"), "payload_bytes").alias(
        "payload_bytes"
    )
    return read_archive(spark, archive_dir).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = tokenize_to_pieces(
        table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a third of the documents are held out from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for ``crc32(doc_id) % of == fold``. Null ids do not belong to any fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
