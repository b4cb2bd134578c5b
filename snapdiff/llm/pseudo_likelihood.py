"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each token is predicted from its left and right context, and the conditional log-probabilities are
summed. Out-of-distribution text scores low. Text is split on ASCII whitespace and tokens are hashed
into buckets. A full softmax would be too expensive, so buckets are binned by frequency into classes of equal
probability mass: the network predicts the class, and corpus counts give the bucket's probability within it.

Both components are trained on every document. Network training runs in a few phases: each task trains
a replica on its own partition, and the replicas are averaged after each phase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    broadcast_model,
    iter_chunks,
    build_struct_array,
    make_text_udf,
    sanitize_utf8,
)
from snapdiff.llm.window_network import NetworkConfig, WindowNetwork
from snapdiff.llm.words import tokenize_by_whitespace

NUM_HASH_BUCKETS = 1 << 20
NUM_CLASSES = 64
# Number of most frequent buckets that get their own input id. The rest share one input id per class.
NUM_FREQUENT_BUCKETS = 4096
# Input id used to pad both ends of a text.
PADDING_ID = 0
BATCH_TOKENS = 1024
LEARNING_RATE = 0.05
# Phase boundaries within an epoch, in sixteenths of the corpus. Early phases are shorter because replicas diverge fastest then.
PHASE_BOUNDS = (0, 1, 4, 16)
# Number of replicas merged per task during tree aggregation.
FAN_IN = 32

_RESULT_TYPE = "n_tokens long, log_likelihood double, perplexity double"


class MaskedModel(NamedTuple):
    """Each bucket's input id, class and within-class log-probability, plus the network shape and parameters."""

    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    shape: tuple[int, ...]
    parameters: np.ndarray


class _TokenStream(NamedTuple):
    """A chunk's texts concatenated with padding around each. ``places`` holds the positions of non-padding tokens."""

    symbols: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    slots: np.ndarray
    owners: np.ndarray


def train_masked_model(
    docs: DataFrame, radius: int = 3, epochs: int = 1
) -> MaskedModel:
    """Train on all tokens in ``text`` with ``radius`` context tokens on each side. Null texts are treated as empty.

    Rows are not deduplicated. If the corpus has no tokens, all buckets are equally likely. Training is
    deterministic given the same rows and partitioning.
    """
    if radius < 1:
        raise ValueError("the radius must be at least 1")
    texts = docs.select(sanitize_utf8().alias("text"))
    model = _init_model(_count_tokens_by_bucket(texts), radius)
    state = np.stack([model.parameters, np.full_like(model.parameters, 1e-3)])
    shard_id = F.pmod(F.xxhash64("text"), PHASE_BOUNDS[-1])
    for start, end in [*pairwise(PHASE_BOUNDS)] * epochs:
        state = _train_phase(
            texts.filter(shard_id.between(start, end - 1)), model, state
        )
    return model._replace(parameters=state[0])


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add or replace the ``pseudo_likelihood`` struct column.

    The struct holds ``n_tokens``, the total ``log_likelihood`` in nats, and the per-token ``perplexity``. Null or
    blank text has no tokens, a log-likelihood of 0 and a null perplexity. Only ``text`` is read, and it is never
    truncated. Nulls in other columns and duplicate rows are allowed. Empty input produces empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: _score_chunk(get_model(), texts), _RESULT_TYPE
    )
    return docs.withColumn("pseudo_likelihood", score_udf(sanitize_utf8()))


def _count_tokens_by_bucket(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(
                counts,
                _hashes_to_buckets(tokenize_by_whitespace(chunk["text"]).hashes),
                1,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_HASH_BUCKETS)


def _init_model(counts: np.ndarray, radius: int) -> MaskedModel:
    """Build an untrained model. Good-Turing-style smoothing gives unseen buckets roughly the total mass of singletons."""
    smoothed_counts = counts + (np.count_nonzero(counts == 1) + 1) / NUM_HASH_BUCKETS
    probs = smoothed_counts / smoothed_counts.sum()
    ranked_buckets = np.argsort(-counts, kind="stable")
    preceding_mass = np.cumsum(probs[ranked_buckets]) - probs[ranked_buckets]
    classes = np.empty(NUM_HASH_BUCKETS, np.int16)
    classes[ranked_buckets] = np.unique(
        (preceding_mass * NUM_CLASSES).astype(np.int16), return_inverse=True
    )[1]
    class_probs = np.bincount(classes, probs)

    input_ids = PADDING_ID + 1 + classes
    input_ids[ranked_buckets[:NUM_FREQUENT_BUCKETS]] = (
        PADDING_ID + 1 + len(class_probs) + np.arange(NUM_FREQUENT_BUCKETS)
    )
    config = NetworkConfig(int(input_ids.max()) + 1, len(class_probs), radius)
    within_class_log_probs = np.log(probs / class_probs[classes]).astype(np.float32)
    parameters = WindowNetwork.untrained(config, class_probs).parameters
    return MaskedModel(
        input_ids, classes, within_class_log_probs, tuple(config), parameters
    )


def _train_phase(texts: DataFrame, model: MaskedModel, state: np.ndarray) -> np.ndarray:
    """Run AdaGrad on each partition and average the resulting states (parameters and accumulated squared gradients)."""
    get_model = broadcast_model(texts.sparkSession, model._replace(parameters=state))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = get_model().parameters.copy()
        num_tokens = 0
        network = WindowNetwork(NetworkConfig(*get_model().shape), local_state[0])
        for chunk in iter_chunks(batches):
            stream = _build_token_stream(get_model(), chunk["text"])
            num_tokens += len(stream.places)
            for input_ids, target_slice in _iter_token_batches(
                stream, network.shape.radius
            ):
                gradient = network.gradient(
                    input_ids,
                    stream.classes[target_slice],
                    stream.symbols[target_slice] != PADDING_ID,
                )
                local_state[1] += gradient * gradient
                local_state[0] -= LEARNING_RATE * gradient / np.sqrt(local_state[1])
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [num_tokens], "state": [local_state.tobytes()]}
            )

    def merge_replicas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tokens, mean_state = _average_states(batches)
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [num_tokens], "state": [mean_state.tobytes()]}
            )

    replicas_df = texts.mapInArrow(train_partition, "tokens long, state binary")
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        replicas_df = replicas_df.repartition(num_partitions).mapInArrow(
            merge_replicas, replicas_df.schema
        )
    num_tokens, mean_state = _average_states(replicas_df.toArrow().to_batches())
    return mean_state.reshape(state.shape) if num_tokens else state


def _average_states(batches: Iterable[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    """Return the total token count and the token-weighted mean of the replica states."""
    total_tokens, weighted_sum = 0, np.zeros(1)
    for batch in batches:
        for num_tokens, state in zip(batch["tokens"].to_pylist(), batch["state"]):
            total_tokens += num_tokens
            weighted_sum = weighted_sum + np.frombuffer(
                state.as_buffer(), np.float32
            ) * float(num_tokens)
    return total_tokens, (weighted_sum / max(total_tokens, 1)).astype(np.float32)


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & NUM_HASH_BUCKETS - 1).astype(np.int64)


def _build_token_stream(model: MaskedModel, texts: pa.Array) -> _TokenStream:
    words = tokenize_by_whitespace(texts)
    radius = NetworkConfig(*model.shape).radius
    buckets = _hashes_to_buckets(words.hashes)
    positions = np.arange(len(buckets)) + radius * (words.owners + 1)
    input_ids, classes = np.full(
        (2, len(buckets) + radius * (len(texts) + 1)), PADDING_ID
    )
    input_ids[positions], classes[positions] = (
        model.symbols[buckets],
        model.classes[buckets],
    )
    return _TokenStream(input_ids, classes, positions, buckets, words.owners)


def _iter_token_batches(
    stream: _TokenStream, radius: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield overlapping batches of input ids with the slice of positions to predict. Each target appears exactly once."""
    for start in range(radius, len(stream.symbols) - radius, BATCH_TOKENS):
        end = min(start + BATCH_TOKENS, len(stream.symbols) - radius)
        yield stream.symbols[start - radius : end + radius], slice(start, end)


def _score_chunk(model: MaskedModel, texts: pa.Array) -> pa.Array:
    network = WindowNetwork(NetworkConfig(*model.shape), model.parameters)
    stream = _build_token_stream(model, texts)
    class_log_probs = np.zeros(len(stream.symbols))
    for input_ids, target_slice in _iter_token_batches(stream, network.shape.radius):
        class_log_probs[target_slice] = network.log_probabilities(
            input_ids, stream.classes[target_slice]
        )
    token_counts = np.bincount(stream.owners, minlength=len(texts))
    log_likelihoods = np.zeros(len(texts))
    np.add.at(
        log_likelihoods,
        stream.owners,
        class_log_probs[stream.places] + model.log_shares[stream.slots],
    )
    perplexity = pa.array(
        np.exp(-log_likelihoods / token_counts.clip(min=1)), mask=token_counts == 0
    )
    return build_struct_array(
        n_tokens=token_counts, log_likelihood=log_likelihoods, perplexity=perplexity
    )
