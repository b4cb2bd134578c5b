"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless
of their names. Rows with null or empty text pass every filter, ids may be null or duplicated, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.decontamination import drop_contaminated
from snapdiff.llm.jaccard_join import drop_near_duplicates
from snapdiff.llm.packing import pack_documents
from snapdiff.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    bootstrap_secret_model,
    table,
    get_tokenizer_path,
)
from snapdiff.llm.secret_scan import REDACTED, redact_secrets
from snapdiff.llm.toxicity import drop_toxic, train_toxicity_model
from snapdiff.session import build_session
from snapdiff.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of the corpus and drop the documents it flags."""
    model = train_toxicity_model(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for documents that contain the redaction marker."""
    redacted = redact_secrets(docs, bootstrap_secret_model(docs), path="source")
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars)


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum, and its position in a training sequence."""
    packed = pack_documents(
        docs, get_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet between stages."""
    docs = table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
