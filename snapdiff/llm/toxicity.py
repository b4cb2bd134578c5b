"""Toxicity scoring with sparse logistic regression, trained with FTRL-Proximal (McMahan et al., 2013).

Each text is represented as a set of hashed features: unigrams, word stems, bigrams, and skip-grams with a gap
of one or two words. Spark counts the features by label and scales each by its log-count ratio (Wang and Manning,
2012), so that a few abusive words are not diluted by the rest of a long text. L1 regularization keeps the
model sparse, and only the nonzero weights are broadcast for scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    broadcast_model,
    iter_chunks,
    select_id_and_text,
    build_list_array,
    concat_ranges,
    release_memory,
    find_run_starts,
    make_text_udf,
    sanitize_utf8,
)
from snapdiff.llm.hashing import GOLDEN_RATIO_64, hash_ranges, mix64, lookup_hashes
from snapdiff.llm.words import distinct, tokenize_by_script
from snapdiff.sources.scratch import materialize

STEM_LENGTHS = (3, 5, 7)
# Distance between the two words of a pair: one bigram and two skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Feature selection thresholds: minimum number of toxic examples, and minimum G-test statistic against the label.
MIN_SUPPORT = 2
MIN_EVIDENCE = 10.0


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``.

    Each step drops a ``dropout`` fraction of the features. Abusive words tend to co-occur, so without dropout
    none would get enough weight to be predictive alone. The ``l1`` penalty is applied once per epoch, so that
    regularization does not weaken when a small dataset is trained for many epochs.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    dropout: float = 0.25
    batch_size: int = 16
    steps: int = 5000


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the bias (the log-odds of a text with no matching features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 1 << 18,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples up to ``max_examples`` labeled documents by ID hash, and uses up to ``max_features`` features, ranked
    by document frequency in the toxic class. Null IDs and labels are skipped. Duplicate IDs are reduced to their
    maximum text and are toxic if any of their labels is. Identical texts are also deduplicated.
    If there are no toxic examples, the model classifies nothing as toxic.
    """
    examples = materialize(_examples(docs, labels, max_examples))
    ratio_model = _fit_log_count_ratios(examples, max_features)
    get_ratio_model = broadcast_model(docs.sparkSession, ratio_model)

    def encode(texts: pa.Array) -> pa.Array:
        text_indices, feature_indices = _match_features(
            get_ratio_model().features, texts
        )
        return build_list_array(
            feature_indices.astype(np.int32), text_indices, len(texts)
        )

    encoded = examples.select(
        "toxic",
        "text_hash",
        make_text_udf(encode, "array<int>")("text").alias("columns"),
    )
    rows = encoded.toArrow().sort_by("text_hash")
    weights, bias = fit_ftrl(
        rows["columns"].combine_chunks(),
        rows["toxic"].to_numpy(),
        ratio_model.weights,
        ftrl,
    )
    del rows
    release_memory()
    return ToxicityModel(
        ratio_model.features[weights != 0], weights[weights != 0], bias
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column with the probability that the full ``text`` is toxic. Null text is treated as empty."""
    get_model = broadcast_model(spark, model)

    def score(texts: pa.Array) -> pa.Array:
        features, weights, bias = get_model()
        text_indices, feature_indices = _match_features(features, texts)
        return pa.array(
            _sigmoid(
                bias + np.bincount(text_indices, weights[feature_indices], len(texts))
            )
        )

    return make_text_udf(score, "double")(sanitize_utf8())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score from 0 to 1.

    The score depends only on the text, which is never truncated. Duplicate rows and nulls in other columns are
    allowed. Null or empty text is scored from the bias alone. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("toxicity", toxicity_score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all columns. Duplicates are all kept or all dropped."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def fit_ftrl(
    rows: pa.ListArray, labels: np.ndarray, scales: np.ndarray, ftrl: FtrlConfig
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse rows of feature indices. Feature i has the value ``scales[i]`` if present.

    The returned weights are already multiplied by the scales. The bias is an extra feature with no L1 penalty.
    """
    if not len(rows):
        return np.zeros(len(scales)), -np.inf
    offsets = rows.offsets.to_numpy()
    feature_indices = rows.values.to_numpy()
    bias_index = len(scales)
    scales = np.append(scales, 1.0)
    batch_positions = np.arange(min(ftrl.batch_size, len(rows)))
    rng = np.random.default_rng(0)
    l1 = np.append(
        np.full(bias_index, ftrl.l1 * ftrl.steps * len(batch_positions) / len(rows)),
        0.0,
    )
    z, grad_norm = np.zeros((2, bias_index + 1))

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - l1[indices], 0
        )
        return -thresholded / ((ftrl.beta + grad_norm[indices]) / ftrl.alpha + ftrl.l2)

    for step in range(ftrl.steps):
        batch = (step * len(batch_positions) + batch_positions) % len(rows)
        lengths = offsets[batch + 1] - offsets[batch]
        keep_mask = rng.random(lengths.sum()) >= ftrl.dropout
        row_indices = np.append(
            np.repeat(batch_positions, lengths)[keep_mask], batch_positions
        )
        col_indices = np.append(
            feature_indices[concat_ranges(offsets[batch], lengths)[keep_mask]],
            np.full(len(batch_positions), bias_index),
        )
        active_cols, inverse = np.unique(col_indices, return_inverse=True)
        weights = compute_weights(active_cols)
        errors = (
            _sigmoid(np.bincount(row_indices, (weights * scales[active_cols])[inverse]))
            - labels[batch]
        )
        gradient = np.bincount(inverse, errors[row_indices]) * scales[active_cols]
        updated_norm = np.hypot(grad_norm[active_cols], gradient)
        z[active_cols] += (
            gradient - (updated_norm - grad_norm[active_cols]) / ftrl.alpha * weights
        )
        grad_norm[active_cols] = updated_norm
    weights = compute_weights(np.arange(bias_index + 1)) * scales
    return weights[:bias_index], float(weights[bias_index])


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    doc_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("toxic").cast("int").alias("toxic"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labeled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduped_docs = labeled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return (
        deduped_docs.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("text_hash", F.xxhash64("text"))
    )


def _fit_log_count_ratios(examples: DataFrame, max_features: int) -> ToxicityModel:
    """Select the discriminative features and weight each by its toxic-to-clean log-count ratio."""

    def count_all_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for text_indices, features in _extract_features(chunk["text"]):
                unique_per_text = features[
                    distinct(mix64(text_indices).view(np.int64) + features)[0]
                ]
                yield pa.record_batch(
                    list(np.unique(unique_per_text, return_counts=True)),
                    ["feature", "texts"],
                )

    def count_candidate_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        features = get_candidates().features
        doc_counts = np.zeros(len(features), np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(doc_counts, _match_features(features, chunk["text"])[1], 1)
        yield pa.record_batch(
            {"feature": features[doc_counts > 0], "texts": doc_counts[doc_counts > 0]}
        )

    def compute_doc_frequencies(label: int, count_fn) -> DataFrame:
        partial_counts = (
            examples.filter(F.col("toxic") == label)
            .select("text")
            .mapInArrow(count_fn, "feature long, texts long")
        )
        return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))

    frequent_features = compute_doc_frequencies(1, count_all_features).filter(
        F.col("texts") >= MIN_SUPPORT
    )
    toxic_table = (
        frequent_features.orderBy(F.desc("texts"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    features = toxic_table["feature"].to_numpy()
    toxic_counts = toxic_table["texts"].to_numpy()
    get_candidates = broadcast_model(
        examples.sparkSession, ToxicityModel(features, toxic_counts)
    )
    clean_table = compute_doc_frequencies(0, count_candidate_features).toArrow()
    clean_counts = np.zeros(len(features))
    clean_counts[np.searchsorted(features, clean_table["feature"].to_numpy())] = (
        clean_table["texts"].to_numpy()
    )

    class_sizes = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    ratios = _compute_significant_ratios(
        np.array([toxic_counts, clean_counts]), np.array(class_sizes)[:, None]
    )
    return ToxicityModel(features[ratios != 0], ratios[ratios != 0])


def _compute_significant_ratios(
    doc_counts: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio, or 0 if it fails the G-test. Input row 0 is toxic and row 1 is clean."""
    class_priors = (class_sizes + 1) / (class_sizes.sum() + 2)
    g_statistic = sum(
        2
        * (
            observed
            * np.log(
                observed.clip(min=1) / (observed.sum(axis=0).clip(min=1) * class_priors)
            )
        ).sum(axis=0)
        for observed in (doc_counts, class_sizes - doc_counts)
    )
    rates = (doc_counts + class_priors) / class_priors
    return np.log(rates[0] / rates[1]) * (g_statistic >= MIN_EVIDENCE)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences, per feature type. Types do not share hashes."""
    words = tokenize_by_script(texts)
    yield words.owners, words.hashes.view(np.int64)
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(words.ends - words.starts >= stem_length)
        stem_hashes = hash_ranges(
            words.units,
            words.starts[word_indices],
            words.starts[word_indices] + stem_length,
        )
        yield words.owners[word_indices], ~stem_hashes.view(np.int64)
    for distance in PAIR_DISTANCES:
        pair_starts = words.window_starts(distance + 1)
        pair_hashes = mix64(
            (words.hashes[pair_starts] + distance) * GOLDEN_RATIO_64
            + words.hashes[pair_starts + distance]
        )
        yield words.owners[pair_starts], pair_hashes.view(np.int64)


def _match_features(
    sorted_features: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) matches as two arrays, sorted by text index."""
    packed_pairs = []
    for text_indices, features in _extract_features(texts):
        matched, feature_indices = lookup_hashes(sorted_features, features)
        packed_pairs.append(text_indices[matched] << 32 | feature_indices)
    packed_pairs = np.sort(np.concatenate(packed_pairs))
    packed_pairs = packed_pairs[find_run_starts(packed_pairs)]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
