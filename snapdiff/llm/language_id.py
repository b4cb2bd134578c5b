"""Span-level language identification for mixed-language text.

Candidate languages for each word are filtered by script, then scored with naive Bayes over the word
and its character trigrams. Viterbi decoding finds the label sequence with the highest total score,
applying a penalty for every language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import array_literal
from snapdiff.llm.batches import (
    broadcast_model,
    iter_chunks,
    build_list_array,
    concat_ranges,
    build_struct_array,
    make_text_udf,
    sanitize_utf8,
)
from snapdiff.llm.hashing import mix64
from snapdiff.llm.words import (
    SCRIPT_COUNT,
    TokenizedWords,
    distinct,
    tokenize_by_script,
)

UNDETERMINED = "und"
NUM_FEATURE_BUCKETS = 1 << 18
# Each language adds 512 KiB to the model, so this limits the broadcast size.
MAX_LANGUAGES = 256
# Minimum fraction of a language's words that must use a script for that script to allow the language.
MIN_SCRIPT_SHARE = 0.02
# Weight of the cross-language average in each language's smoothed feature probabilities.
SMOOTHING = 0.01
# Scores are quantized to integer points. A word's features overlap, so their log-likelihood is divided by 3.
POINTS_PER_NAT = 12
FEATURE_OVERLAP = 3
# Cap on a single word's evidence, in nats, so that a loanword does not create its own span.
MAX_WORD_EVIDENCE = 5
# The Viterbi forward pass is vectorized across lanes (blocks) of this many words.
WORDS_PER_LANE = 64

_RESULT_TYPE = (
    "lang string, score double, spans array<struct<start:long,end:long,lang:string>>"
)


class LanguageModel(NamedTuple):
    """Languages by descending frequency, their log-probabilities per feature bucket, and a per-script language mask."""

    languages: list[str]
    log_rates: np.ndarray
    allowed: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from ``text`` feature counts per ``lang``, skipping rows with a null language or no letters."""
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_utf8().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    top_languages_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in top_languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    indexed_df = labelled_df.withColumn(
        "lang", F.array_position(array_literal(languages, "string"), F.col("lang")) - 1
    )
    partial_counts_df = indexed_df.mapInArrow(
        _count_features, "lang long, slot long, count double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((NUM_FEATURE_BUCKETS + SCRIPT_COUNT, len(languages)), np.float32)
    counts[totals["slot"].to_numpy(), totals["lang"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    feature_probs, script_shares = (
        part / part.sum(axis=0, dtype=float).clip(min=1)
        for part in np.split(counts, [NUM_FEATURE_BUCKETS])
    )
    background_probs = feature_probs.sum(axis=1, keepdims=True) / max(1, len(languages))
    allowed = script_shares >= MIN_SCRIPT_SHARE
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(
        languages,
        np.log(feature_probs + SMOOTHING * background_probs + 1e-12).astype(np.float16),
        allowed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add or replace the ``language`` struct column. ``switch_penalty`` is in nats.

    ``spans`` holds code point ranges and their languages, ``lang`` is the language covering the most
    letters, and ``score`` is its fraction of the letters multiplied by its confidence. Ties go to the language
    that was more frequent in training. The result is ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages. Only ``text`` is read, and it is never truncated. Nulls in other columns
    and duplicate rows are allowed. Empty input produces empty output.
    """
    if switch_penalty < 0:
        raise ValueError("the switch penalty cannot be negative")
    get_model = broadcast_model(docs.sparkSession, model)
    penalty = round(switch_penalty * POINTS_PER_NAT)
    label_udf = make_text_udf(
        lambda texts: _label(get_model(), penalty, texts), _RESULT_TYPE
    )
    return docs.withColumn("language", label_udf(sanitize_utf8()))


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text ``bounds[i]:bounds[i + 1]`` and return the first word index and state of every span."""
    text_starts = bounds[:-1][np.diff(bounds) > 0]
    ends = bounds[1:][np.diff(bounds) > 0]
    penalties = np.full(len(scores), penalty, np.int32)
    penalties[text_starts] = 0
    path_scores = _viterbi_forward(scores, penalties)
    is_span_start = np.roll(path_scores, 1, axis=0) < -penalty
    is_span_start[text_starts] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32)[:, None], axis=0
    )

    state_by_start = np.full(len(scores), -1)
    while len(ends):
        states = path_scores[ends - 1].argmax(axis=1)
        starts = backpointers[ends - 1, states]
        state_by_start[starts] = states
        text_starts, ends = (
            text_starts[starts > text_starts],
            starts[starts > text_starts],
        )
    return np.flatnonzero(state_by_start >= 0), state_by_start[state_by_start >= 0]


def _viterbi_forward(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the best path score for each word and state, relative to the best state at that word.

    Words are split into lanes that are processed in lockstep. A lane is recomputed whenever the previous
    lane's final scores change. The effect of initial scores fades quickly, so this converges in two or three passes.
    """
    num_words, num_states = scores.shape
    padding = -num_words % WORDS_PER_LANE
    emissions = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, WORDS_PER_LANE, num_states)
        .transpose(1, 2, 0)
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(-1, WORDS_PER_LANE).T
    path_scores = np.zeros(emissions.shape, np.int32)
    initial_scores = np.zeros(emissions.shape[1:], np.int32)
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        previous = initial_scores[:, stale_lanes]
        lane_scores = emissions.take(stale_lanes, axis=2)
        for current, switch_score in zip(
            lane_scores, switch_scores.take(stale_lanes, axis=1)
        ):
            current += np.maximum(previous, switch_score)
            current -= current.max(axis=0)
            previous = current
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (initial_scores[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_scores[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(2, 0, 1).reshape(-1, num_states)[:num_words]


def _hash_features(
    words: TokenizedWords, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature buckets and counts for the selected words: one feature per word plus one trigram per letter."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    letters = words.units[concat_ranges(words.starts[word_indices], lengths)].astype(
        np.uint64
    )
    offsets = np.cumsum(lengths) - lengths
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets] = next_letters[offsets + lengths - 1] = 0
    hashes = np.insert(
        mix64(prev_letters << 42 | letters << 21 | next_letters),
        offsets,
        words.hashes[word_indices],
    )
    return (hashes & NUM_FEATURE_BUCKETS - 1).astype(np.int64), lengths + 1


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition. Indices past the feature buckets hold word counts per script."""
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_FEATURE_BUCKETS + SCRIPT_COUNT)
    )
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                words = tokenize_by_script(chunk["text"])
                unique_indices, inverse_indices = distinct(words.hashes)
                buckets, sizes = _hash_features(words, unique_indices)
                np.add.at(
                    counts[lang],
                    buckets,
                    np.repeat(np.bincount(inverse_indices).astype(float), sizes),
                )
                counts[lang][NUM_FEATURE_BUCKETS:] += np.bincount(
                    words.kinds, minlength=SCRIPT_COUNT
                )
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": np.full(len(buckets), lang),
                "slot": buckets,
                "count": bucket_counts[buckets],
            }
        )


def _score_words(
    model: LanguageModel, words: TokenizedWords, penalty: int
) -> np.ndarray:
    """Score each word per language, with the best at 0. Languages excluded by script score low enough to force a switch."""
    unique_indices, inverse_indices = distinct(words.hashes)
    buckets, sizes = _hash_features(words, unique_indices)
    log_probs = (
        np.add.reduceat(
            model.log_rates.take(buckets, axis=0).astype(np.float32),
            np.cumsum(sizes) - sizes,
        )
        / FEATURE_OVERLAP
    )
    allowed = model.allowed[words.kinds[unique_indices]]
    log_probs -= log_probs.max(axis=1, where=allowed, initial=-np.inf, keepdims=True)
    scores = np.where(
        allowed,
        np.rint(log_probs.clip(min=-MAX_WORD_EVIDENCE) * POINTS_PER_NAT),
        -2 * penalty - 1,
    )
    return scores.astype(np.int32).take(inverse_indices, axis=0)


def _label(model: LanguageModel, penalty: int, texts: pa.Array) -> pa.Array:
    words = tokenize_by_script(texts)
    num_texts = len(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    dominant_langs = np.full(num_texts, len(model.languages))
    confidence = np.zeros(num_texts)
    first_words = states = np.empty(0, np.int64)
    if model.languages and len(words.hashes):
        scores = _score_words(model, words, penalty)
        first_words, states = viterbi_decode(scores, words.bounds, penalty)
        letter_counts = np.zeros((num_texts, len(model.languages)))
        np.add.at(
            letter_counts,
            (words.owners[first_words], states),
            np.add.reduceat(words.ends - words.starts, first_words),
        )
        dominant_langs = np.where(
            words.counts() > 0, letter_counts.argmax(axis=1), dominant_langs
        )

        is_dominant = states == dominant_langs[words.owners[first_words]]
        log_probs = np.zeros_like(letter_counts)
        np.add.at(
            log_probs,
            words.owners[first_words[is_dominant]],
            np.add.reduceat(scores, first_words, dtype=float)[is_dominant]
            / POINTS_PER_NAT,
        )
        dominant_share = letter_counts.max(axis=1) / letter_counts.sum(axis=1).clip(
            min=1
        )
        confidence = dominant_share / np.exp(
            log_probs - log_probs.max(axis=1, keepdims=True)
        ).sum(axis=1)

    last_words = np.append(first_words, len(words.hashes))[1:] - 1
    text_offsets = words.text_offsets[words.owners[first_words]]
    spans = build_struct_array(
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
        lang=labels.take(states),
    )
    return build_struct_array(
        lang=labels.take(dominant_langs),
        score=confidence,
        spans=build_list_array(spans, words.owners[first_words], num_texts),
    )
