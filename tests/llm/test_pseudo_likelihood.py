"""Tests for the window network and pseudo-likelihood scoring of unseen text."""

from __future__ import annotations

from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from snapdiff.llm import pseudo_likelihood, queries
from snapdiff.llm.pseudo_likelihood import (
    PADDING_ID,
    NUM_HASH_BUCKETS,
    score_pseudo_likelihood,
    train_masked_model,
)
from snapdiff.llm.window_network import NetworkConfig, WindowNetwork
from snapdiff.llm.words import tokenize_by_whitespace
from snapdiff.sources.inline import inline_table
from tests.llm.helpers import with_clashing_columns


def generate_sentences(seed: int, num_sentences: int) -> list[str]:
    """Generate synthetic three-word sentences as a flat word list. Words in a sentence share a numeric suffix."""
    return [
        f"{stem}{suffix}"
        for suffix in Random(seed).choices(range(8), k=num_sentences)
        for stem in ("the", "cat", "sits")
    ]


def score_texts(docs, model, *texts):
    return [
        row.pseudo_likelihood
        for row in sorted(
            score_pseudo_likelihood(docs(*enumerate(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        inline_table(
            spark,
            [(" ".join(generate_sentences(n, 200)),) for n in range(400)],
            "text string",
        )
    )


@pytest.fixture
def network():
    config = NetworkConfig(symbols=6, classes=4, radius=2, embedding=3, hidden=5)
    return WindowNetwork(
        config,
        np.random.default_rng(0).normal(size=sum(a * b for a, b in config.layers())),
    )


def test_gradient_matches_finite_differences(network):
    input_ids = np.array([0, 1, 2, 2, 3, 4, 5, 1])
    targets = np.array([1, 3, 0, 2])
    loss_mask = np.array([1, 1, 0, 1], bool)

    def loss(parameters):
        return (
            -WindowNetwork(network.shape, parameters)
            .log_probabilities(input_ids, targets)[loss_mask]
            .sum()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (loss(network.parameters + step) - loss(network.parameters - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(input_ids, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_prediction_uses_bidirectional_context_and_masks_target_token(network):
    def predict_probs(*input_ids):
        return [
            np.exp(
                network.log_probabilities(np.array(input_ids), np.array([target]))[0]
            )
            for target in range(4)
        ]

    baseline = predict_probs(1, 2, 3, 4, 5)
    assert (
        sum(baseline) == pytest.approx(1) and predict_probs(1, 2, 0, 4, 5) == baseline
    )
    assert predict_probs(0, 2, 3, 4, 5) != baseline != predict_probs(1, 2, 3, 4, 0)


def test_shuffled_and_unknown_words_increase_perplexity(docs, model):
    words = generate_sentences(-1, 30)
    texts = words, Random(0).sample(words, len(words)), [f"{word}###" for word in words]
    fluent, shuffled, garbled = (
        score.perplexity for score in score_texts(docs, model, *map(" ".join, texts))
    )
    assert fluent < 2 and 24 < shuffled < garbled


def test_score_is_sum_of_conditional_log_probabilities(docs, model):
    text = " ".join(generate_sentences(-2, 500) + ["stray"])
    buckets = (
        tokenize_by_whitespace(pa.array([text])).hashes % NUM_HASH_BUCKETS
    ).astype(int)
    padded_ids = np.pad(model.symbols[buckets], 3, constant_values=PADDING_ID)
    network = WindowNetwork(NetworkConfig(*model.shape), model.parameters)
    classes = model.classes[buckets]
    class_log_probs = [
        network.log_probabilities(padded_ids[i : i + 7], classes[[i]])[0]
        for i in range(len(buckets))
    ]
    _, score, _ = score_texts(docs, model, "the1 cat1", text, "sits2")
    assert score.n_tokens == 1501
    assert score.log_likelihood == pytest.approx(
        sum(class_log_probs) + model.log_shares[buckets].sum(), rel=1e-3
    )
    assert np.bincount(model.classes, np.exp(model.log_shares)) == pytest.approx(
        1, rel=1e-4
    )


def test_tree_aggregation_matches_flat_parameter_averaging(docs, stored, spark):
    corpus_df = spark.read.parquet(
        stored(docs(*((n, " ".join(generate_sentences(n, 20))) for n in range(60))))
    )
    with mock.patch.object(pseudo_likelihood, "FAN_IN", 2):
        tree_averaged_model = train_masked_model(corpus_df)
    assert np.allclose(
        tree_averaged_model.parameters,
        train_masked_model(corpus_df).parameters,
        atol=1e-3,
    )


def test_handles_edge_case_rows(docs, model):
    docs_df = with_clashing_columns(
        docs((None, None), (1, " "), (1, "the1 " * 150_000), (1, "the1 " * 150_000))
    )
    scores = sorted(
        row.pseudo_likelihood
        for row in score_pseudo_likelihood(docs_df, model).collect()
    )
    assert scores[:2] == [(0, 0.0, None)] * 2 and scores[2].n_tokens == 150_000
    assert scores[2].log_likelihood == pytest.approx(scores[3].log_likelihood)
    assert score_texts(docs, train_masked_model(docs()), "any word")[
        0
    ].perplexity == pytest.approx(NUM_HASH_BUCKETS, rel=1e-3)


def test_network_outperforms_unigram_baseline(spark, corpus_dir):
    corpus_df = queries.table(spark, corpus_dir, "documents")
    baseline_df = score_pseudo_likelihood(
        corpus_df, train_masked_model(corpus_df, epochs=0)
    ).select("pseudo_likelihood.*")
    trained_score, baseline_score = (
        df.selectExpr("sum(log_likelihood) / sum(n_tokens)").first()[0]
        for df in (queries.fluency_scores(spark, corpus_dir), baseline_df)
    )
    assert trained_score > baseline_score + 0.1
