"""Tests for document-level and span-level language identification."""

from __future__ import annotations

import numpy as np
import pytest

from snapdiff.llm import queries
from snapdiff.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.helpers import to_multiset
from tests.llm.helpers import with_clashing_columns

LANGUAGE_SAMPLES = {
    "en": "the weather is fine and the children walk with their friends through the woods",
    "de": "das wetter ist schön und die kinder gehen mit ihren freunden durch den wald",
    "ru": "погода хорошая и дети гуляют со своими друзьями по лесу",
}


@pytest.fixture
def model(table):
    edge_case_rows = [
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
        ("en", LANGUAGE_SAMPLES["en"]),
    ]
    return train_language_model(
        with_clashing_columns(
            table(
                "lang string, text string", *LANGUAGE_SAMPLES.items(), *edge_case_rows
            )
        )
    )


def compute_best_path_score(scores, penalty):
    path_scores = scores[0]
    for row in scores[1:]:
        path_scores = np.maximum(path_scores, path_scores.max() - penalty) + row
    return path_scores.max()


@pytest.mark.parametrize(
    ("penalty", "silent_share"), [(0, 0), (7, 0), (40, 0.5), (9, 0.99)]
)
def test_viterbi_decode_finds_optimal_path(penalty, silent_share):
    rng = np.random.default_rng(penalty)
    bounds = np.array([0, 0, 1, 64, 128, 130, 130, 1500, 1700])
    scores = (
        rng.integers(-9, 1, (1700, 4)) * (rng.random((1700, 1)) >= silent_share)
    ).astype(np.int32)
    span_starts, states = viterbi_decode(scores, bounds, penalty)
    labels = np.repeat(states, np.diff(span_starts, append=len(scores)))
    for doc_scores, path in zip(np.split(scores, bounds), np.split(labels, bounds)):
        if len(doc_scores):
            path_score = doc_scores[
                np.arange(len(doc_scores)), path
            ].sum() - penalty * np.count_nonzero(np.diff(path))
            assert path_score == compute_best_path_score(doc_scores, penalty)


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(docs, model):
    spans = [
        ("en", "The children walk through the woods"),
        ("ru", "ЯЩЕРИЦА"),
        ("de", LANGUAGE_SAMPLES["de"]),
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in spans)
    loanword_text = "the children walk with kinder through the woods"
    mixed_row, loanword_row = sorted(
        identify_languages(docs((1, mixed_text), (2, loanword_text)), model).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end])
        for span in mixed_row.language.spans
    ] == spans
    assert mixed_row.language.lang == "de" and 0.5 < mixed_row.language.score < 0.7
    assert (
        loanword_row.language.spans == [(0, len(loanword_text), "en")]
        and loanword_row.language.score > 0.99
    )


def test_handles_edge_case_rows(docs, table, model):
    rows = [
        (1, None),
        (1, ""),
        (2, "12 ²?"),
        (None, "wald " * 200_000),
        (3, "λόγος"),
        (3, "λόγος"),
    ]
    result_df = identify_languages(
        with_clashing_columns(docs(*rows)), model
    ).selectExpr("doc_id", "language.lang", "language.score")
    expected = [
        (1, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (None, "de", 1.0),
        *[(3, "en", 1 / 3)] * 2,
    ]
    assert model.languages == ["en", "de", "ru"] and to_multiset(
        result_df
    ) == to_multiset(expected)
    untrained_model = train_language_model(table("lang string, text string"))
    assert identify_languages(docs((1, "words")), untrained_model).first().language == (
        "und",
        0.0,
        [],
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions_df = queries.document_languages(spark, corpus_dir).join(
        queries.table(spark, corpus_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 200 < len(held_out) < 300 and all(0 <= row.score <= 1 for row in held_out)
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out)
