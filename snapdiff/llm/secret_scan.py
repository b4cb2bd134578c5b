"""Detect and redact credentials, using a random forest to filter out false positives from pattern matching.

The forest classifies each candidate by its length, character transitions, dictionary word coverage,
document path and neighbouring words. It is trained on labelled findings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from snapdiff.llm.batches import (
    broadcast_model,
    iter_chunks,
    make_text_udf,
    sanitize_utf8,
)
from snapdiff.llm.forest import fit_forest, predict_forest_probability
from snapdiff.llm.secret_candidates import (
    WORD_LENGTHS,
    Finding,
    extract_features,
    find_candidates,
    neighbour_words,
    path_words,
)

REDACTED = "[SECRET]"
# Common words in placeholders and identifiers. Always included in the model's dictionary.
CODE_WORDS = """
    access api auth change client config credentials default dummy example get here insert key name password
    placeholder replace sample secret settings test this token user value your
""".split()
# Minimum number of findings a neighbouring word or path word must appear in to get its own log-odds.
MIN_WORD_SUPPORT = 10

_SECRET_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_RESULT_TYPE = pa.struct(
    {
        "n_candidates": pa.int64(),
        "secrets": pa.list_(_SECRET_TYPE),
        "redacted": pa.string(),
    }
)


class SecretModel(NamedTuple):
    """Secret classifier: a dictionary, log-odds for neighbouring words and path words, and a random forest."""

    dictionary: frozenset[str]
    neighbour_odds: dict[str, float]
    path_odds: dict[str, float]
    forest: np.ndarray | None

    def features(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return a feature matrix with one row per finding."""
        rows = [
            extract_features(
                finding, self.dictionary, self.neighbour_odds, self.path_odds
            )
            for finding in findings
        ]
        return np.array(rows, float)


def build_corpus_dictionary(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the most frequent ASCII alphabetic words in the corpus, excluding words that occur only once."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 8 << 20):
            words, counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(chunk["text"]))
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words, "count": counts}).filter(
                pc.ascii_is_alpha(words)
            )

    partial_counts = docs.select(sanitize_utf8().alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    partial_counts = partial_counts.where(
        F.length("word").between(WORD_LENGTHS[0], WORD_LENGTHS[-1])
    )
    word_counts = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where("count > 1")
    )
    return (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(size)
        .toArrow()["word"]
        .to_pylist()
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 50_000,
    trees: int = 40,
    depth: int = 10,
) -> SecretModel:
    """Train a model on findings (``candidate``, ``before``, ``after``, ``path``) labelled with ``is_secret``.

    Uses at most ``max_findings`` distinct findings, sampled by hash. Rows with no candidate or label are
    skipped, and other nulls are treated as empty strings. Raises ``ValueError`` unless both classes are present.
    """
    columns = [
        F.coalesce(sanitize_utf8(name), F.lit("")).alias(name)
        for name in Finding._fields
    ]
    valid_df = (
        findings.select(*columns, F.col("is_secret").cast("boolean"))
        .where("candidate != ''")
        .dropna()
        .distinct()
    )
    rows = valid_df.orderBy(F.xxhash64(*valid_df.columns)).limit(max_findings).collect()
    examples = [Finding(*row[:-1]) for row in rows]
    labels = np.array([row[-1] for row in rows], bool)
    if labels.all() or not labels.any():
        raise ValueError("the findings must include both secrets and false positives")
    log_odds = (
        _compute_word_log_odds(examples, labels, get_words)
        for get_words in (neighbour_words, path_words)
    )
    model = SecretModel(frozenset([*dictionary, *CODE_WORDS]), *log_odds, forest=None)
    return model._replace(
        forest=fit_forest(
            findings.sparkSession, model.features(examples), labels, trees, depth
        )
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``secret_scan`` struct column. ``path`` is the name of the document path column.

    The struct contains ``n_candidates``, ``secrets`` (code point ranges with a probability of at least
    ``threshold``) and the ``redacted`` text, which is null if no secret is found. Null texts and paths are
    treated as empty strings. Each row is scanned independently and without truncation, so duplicate rows
    and nulls in other columns are allowed. Empty input produces empty output.
    """
    return docs.withColumn(
        "secret_scan", _build_scan_column(docs, model, path, threshold)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each secret in ``text`` with a redaction marker, leaving all other data unchanged."""
    return docs.withColumn(
        "text",
        F.coalesce(
            _build_scan_column(docs, model, path, threshold)["redacted"], "text"
        ),
    )


def _compute_word_log_odds(
    findings: Sequence[Finding], labels: np.ndarray, get_words: Callable
) -> dict[str, float]:
    total_counts = Counter()
    secret_counts = Counter()
    prior = labels.mean()
    for finding, is_secret in zip(findings, labels):
        words = set(get_words(finding))
        total_counts.update(words)
        secret_counts.update(words if is_secret else ())
    return {
        word: math.log(
            (secret_counts[word] / prior + 1)
            / ((count - secret_counts[word]) / (1 - prior) + 1)
        )
        for word, count in total_counts.items()
        if count >= MIN_WORD_SUPPORT
    }


def _build_scan_column(
    docs: DataFrame, model: SecretModel, path: str | None, threshold: float
) -> Column:
    get_model = broadcast_model(docs.sparkSession, model)
    scan_udf = make_text_udf(
        lambda texts, paths: _scan_chunk(get_model(), threshold, texts, paths),
        from_arrow_type(_RESULT_TYPE),
    )
    return scan_udf(sanitize_utf8(), sanitize_utf8(path) if path else F.lit(""))


def _scan_chunk(
    model: SecretModel, threshold: float, texts: pa.Array, paths: pa.Array
) -> pa.Array:
    texts = texts.to_pylist()
    candidates_per_text = [
        list(find_candidates(text or "", path or ""))
        for text, path in zip(texts, paths.to_pylist())
    ]
    features = model.features(
        [finding for candidates in candidates_per_text for _, _, finding in candidates]
    )
    probabilities = iter(predict_forest_probability(model.forest, features).tolist())
    results = []
    for text, candidates in zip(texts, candidates_per_text):
        scored_spans = [
            (start, end, next(probabilities)) for start, end, _ in candidates
        ]
        secrets = [span for span in scored_spans if span[2] >= threshold]
        clean_spans = zip(
            [0, *(end for _, end, _ in secrets)],
            [*(start for start, _, _ in secrets), None],
        )
        results.append(
            (
                len(scored_spans),
                secrets,
                REDACTED.join(text[a:b] for a, b in clean_spans) if secrets else None,
            )
        )
    return pa.array(results, _RESULT_TYPE)
