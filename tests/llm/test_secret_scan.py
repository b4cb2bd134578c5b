"""Tests for secret scanning. All credentials are fake and generated from random characters."""

from __future__ import annotations

import re
import string
from random import Random

import numpy as np
import pytest

from snapdiff.llm import queries
from snapdiff.llm.forest import fit_forest, predict_forest_probability
from snapdiff.llm.secret_candidates import dictionary_coverage
from snapdiff.llm.secret_examples import FINDING_SCHEMA, generate_synthetic_findings
from snapdiff.llm.secret_scan import (
    REDACTED,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from tests.helpers import to_multiset
from tests.llm.helpers import line, prose, with_clashing_columns

DICTIONARY = [
    *sorted(set(prose("dictionary", 3000))),
    "inter",
    "national",
    "factory",
    "abstract",
    "manager",
]


def random_text(
    seed: object, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(Random(str(seed)).choices(alphabet, k=length))


def random_hex(seed: object) -> str:
    return random_text(seed, 40, "0123456789abcdef")


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_synthetic_findings(spark, DICTIONARY), DICTIONARY
    )


def test_redacts_credentials_and_preserves_benign_candidates(docs, model):
    key_body = f"{random_text(6, 64)}\n{random_text(7, 64)}"
    secrets = {
        'é token = "{}" here': random_hex(1),
        "export SERVICE_API_KEY={}": random_text(2, 32),
        "use {} to log in": "ghp_" + random_text(3, 36),
        "mysql://admin:{}@localhost/shop": random_text(4, 14),
        "Authorization: Bearer {}": random_text(5, 48),
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----": key_body,
    }
    benign_texts = [
        f"fixed in commit {random_hex(8)}",
        f'sha256 = "{random_hex(9)}"',
        'password = "your_password_here"',
        "api_key: xxxxxxxxxxxxxxxxxxxxxxxx",
        "an AbstractFactoryManager for internationalinternational use",
        "order 4768280566741189 shipped",
    ]
    texts = [
        template.format(value) for template, value in secrets.items()
    ] + benign_texts
    expected = [template.format(REDACTED) for template in secrets] + benign_texts
    assert sorted(redact_secrets(docs(*enumerate(texts)), model).collect()) == list(
        enumerate(expected)
    )
    assert (
        scan_secrets(docs(*enumerate(texts)), model)
        .filter("secret_scan.n_candidates = 0")
        .isEmpty()
    )


def test_model_learns_benign_paths_from_triaged_findings(table):
    labels_by_path = {"deploy/live.env": True, "tests/fixtures.env": False}
    triaged_rows = [
        (random_hex((path, n)), "token=", None, path, labels_by_path[path])
        for path in labels_by_path
        for n in range(40)
    ]
    edge_case_rows = [
        (None, "", "", "", True),
        ("unlabelled", "", "", None, None),
        triaged_rows[0],
    ]
    model = train_secret_model(
        table(FINDING_SCHEMA, *triaged_rows, *edge_case_rows), [], trees=20
    )
    files_df = table(
        "path string, text string",
        *((path, f"token={random_hex('new')}") for path in labels_by_path),
    )
    result_df = scan_secrets(files_df, model, path="path").selectExpr(
        "path", "size(secret_scan.secrets) = 1"
    )
    assert dict(result_df.collect()) == labels_by_path
    with pytest.raises(ValueError, match="both secrets and false positives"):
        train_secret_model(table(FINDING_SCHEMA, triaged_rows[0]), [])


def test_exported_forest_predicts_xor_of_two_features(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    forest = fit_forest(spark, features[:2000], labels[:2000], trees=10, depth=6)
    assert (
        np.mean(
            (predict_forest_probability(forest, features[2000:]) > 0.5) == labels[2000:]
        )
        > 0.95
    )


def test_dictionary_keeps_frequent_words_and_coverage_handles_overlaps(docs):
    assert build_corpus_dictionary(
        docs((1, "Ant bee bee a a x9z x9z"), (2, None), (3, "bee ant once"))
    ) == ["bee", "ant"]
    assert dictionary_coverage("PassWord-x", {"pass", "sword"}) == 0.8


def test_handles_edge_case_rows(docs, model):
    secret_text = f"secret = '{random_hex(1)}'"
    long_text = line("long", 150_000)
    rows = [
        (None, secret_text),
        (1, f"{long_text} {secret_text} {secret_text}"),
        (2, None),
        (2, ""),
        (2, ""),
        (3, "a" * 50_000),
    ]
    expected = [
        (doc_id, text and text.replace(random_hex(1), REDACTED))
        for doc_id, text in rows
    ]
    assert to_multiset(
        redact_secrets(with_clashing_columns(docs(*rows)), model, "doc_id")
    ) == to_multiset(with_clashing_columns(docs(*expected)))
    assert scan_secrets(
        with_clashing_columns(docs((1, None))), model
    ).first().secret_scan == (0, [], None)


def test_query_finds_all_corpus_secrets_without_false_positives(spark, corpus_dir):
    corpus_rows = queries.table(spark, corpus_dir, "documents").collect()
    secret_pattern = re.compile(r'token = "(\w{40})"', re.IGNORECASE)
    expected = [
        (row.doc_id, *match.span(1))
        for row in corpus_rows
        for match in secret_pattern.finditer(row.text)
    ]
    findings_df = (
        queries.secret_findings(spark, corpus_dir)
        .selectExpr("doc_id", "inline(secrets)")
        .drop("probability")
    )
    assert expected and to_multiset(findings_df) == to_multiset(expected)
