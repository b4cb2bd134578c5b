"""Tests for toxicity scoring. The abusive words and phrases used here are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapdiff.llm import queries
from snapdiff.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    fit_ftrl,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import to_multiset
from tests.llm.helpers import line, with_clashing_columns


@pytest.fixture
def labels(table):
    return lambda *rows: table("doc_id bigint, toxic int", *rows)


def test_ftrl_matches_published_update_rule():
    rows = [[0, 1], [1], [0, 2], [], [1, 2]]
    targets = [1, 0, 1, 0, 0]
    scales = [2.0, 1.0, 0.5, 1.0]
    config = FtrlConfig(l1=0.075, dropout=0, batch_size=1, steps=40)
    z, n = [0.0] * 4, [0.0] * 4

    def compute_weight(i):
        thresholded = max(abs(z[i]) - 8 * config.l1 * (i < 3), 0)
        return -math.copysign(thresholded, z[i]) / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for row, target in [*zip(rows, targets)] * 8:
        weights = {i: compute_weight(i) for i in [*row, 3]}
        error = (
            1 / (1 + math.exp(-sum(w * scales[i] for i, w in weights.items()))) - target
        )
        for i, w in weights.items():
            gradient = error * scales[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha * w
            )
            n[i] += gradient**2
    fitted_weights, bias = fit_ftrl(
        pa.array(rows), np.array(targets), np.array(scales[:3]), config
    )
    assert [*fitted_weights, bias] == pytest.approx(
        [compute_weight(i) * scales[i] for i in range(4)]
    )


def test_learns_sparse_model_of_unigrams_and_skip_grams(docs, labels):
    phrases = [
        ("gronk", 1),
        ("you {} turnip", 1),
        ("turnip {} you", 0),
        ("you {} {} {} turnip", 0),
        ("", 0),
        ("", 0),
    ]
    rows, label_rows = [], []
    for doc_id, (phrase, toxic) in enumerate(phrases * 80):
        phrase = phrase.format(*line(("gap", doc_id), 3).split())
        rows.append((doc_id, f"{line(doc_id, 20)} {phrase} {line(-doc_id, 20)}"))
        label_rows.append((doc_id, toxic))
    model = train_toxicity_model(docs(*rows), labels(*label_rows[:360]))
    held_out_df = docs(*rows[360:], (-1, f"{line('long', 150_000)} «GRONK»!"))
    predictions_df = score_toxicity(held_out_df, model).selectExpr(
        "doc_id", "int(toxicity >= 0.7)"
    )
    assert (
        to_multiset(predictions_df) == to_multiset([*label_rows[360:], (-1, 1)])
        and len(model.weights) < 100
    )


def test_handles_edge_case_rows(docs, labels):
    rows = [(n, f"{line(n, 5)} {'gronk' * (n % 2)}") for n in range(40)]
    edge_cases = [(None, "fine"), (50, None), (51, ""), rows[0]]
    labels_df = labels(
        *((n, n % 2) for n in range(40)),
        (1, 0),
        (None, 1),
        (50, 0),
        (51, None),
        (99, 1),
    )
    corpus_df = with_clashing_columns(docs(*rows, *edge_cases, (None, "gronk")))
    model = train_toxicity_model(
        corpus_df, labels_df.withColumn("text", labels_df.toxic)
    )
    assert to_multiset(drop_toxic(corpus_df, model)) == to_multiset(
        with_clashing_columns(docs(*rows[::2], *edge_cases))
    )
    assert (
        score_toxicity(corpus_df, model)
        .filter("doc_id IN (50, 51)")
        .select("toxicity")
        .distinct()
        .count()
        == 1
    )
    assert to_multiset(
        drop_toxic(corpus_df, train_toxicity_model(corpus_df, labels()))
    ) == to_multiset(corpus_df)


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(source_dir / "labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    # Flip every held-out label in the query's input. This must not affect the predictions.
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out_ids)}
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")

    scored_rows = [
        row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 10 * confusion_matrix[0, 1]
    )
