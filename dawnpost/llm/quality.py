"""A text quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words and character n-grams are hashed to rows of an embedding table. A text is represented by the
mean of its embeddings, and a softmax layer maps that to label probabilities. The embeddings and the
softmax layer are both trained with stochastic gradient descent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from dawnpost.llm.arrays import TextArray, changes, expand_ranges, segment_sum
from dawnpost.llm.frames import (
    attach,
    bounded_sample,
    stage,
    make_text_udf,
    sanitized_text,
)

_BUCKET_BITS = 18
_NGRAM_SIZES = range(2, 5)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Consecutive duplicate words and their n-grams share this bucket, so repetition is one feature.
_AGAIN = 1


def _extract_features(texts: TextArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets, first for words and then for each n-gram size."""
    word_hashes, word_starts = texts.word_hashes()
    offsets = np.searchsorted(word_starts, texts.offsets)
    repeats = np.setdiff1d(np.flatnonzero(~changes(word_hashes)), offsets)
    buckets = (word_hashes >> 64 - _BUCKET_BITS).astype(np.uint32)
    buckets[repeats] = _AGAIN
    yield buckets, offsets

    code_points, byte_offsets = texts.code_points()
    offsets = np.searchsorted(byte_offsets, texts.offsets)
    starts, ends = np.searchsorted(
        byte_offsets, [word_starts[repeats - 1], word_starts[repeats]]
    )
    repeated_chars = expand_ranges(starts, ends - starts)
    # One n-gram of each size ends at every character, truncated at the start of its text.
    hashes = code_points * _HASH_MULTIPLIER
    for _ in _NGRAM_SIZES:
        prefix_hashes = np.empty(len(code_points) + 1, np.uint32)
        prefix_hashes[1:] = hashes ^ hashes >> 15
        prefix_hashes[offsets] = 0
        hashes = (prefix_hashes[:-1] + code_points) * _HASH_MULTIPLIER
        buckets = hashes >> 32 - _BUCKET_BITS
        buckets[repeated_chars] = _AGAIN
        yield buckets, offsets


def _bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    features = np.concatenate(
        [buckets for buckets, _ in _extract_features(TextArray.of([text]))]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / max(1, len(features))).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """The embedding table, and the weights and bias of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train(
    examples: Sequence[tuple[str, int]],
    dimensions: int = 8,
    epochs: int = 2,
    embedding_lr: float = 20.0,
    softmax_lr: float = 0.01,
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rates linearly to zero.

    Each embedding has its own learning rate, as in AdaGrad, since the gradients of frequent and
    rare features differ a thousandfold. Small training sets get more epochs.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    grad_sq_sums = np.full(len(embeddings), 1e-4, np.float32)
    weights = rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    epochs = max(epochs, min(20, 3000 // max(1, len(examples))))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        text, label = examples[index]
        buckets, frequencies = _bag_of_features(text)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        logits = weights @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[label] -= 1

        decay = 1 - step / len(order)
        grad = error @ weights
        grad_sq_sums[buckets] += frequencies**2 * (grad @ grad)
        step_sizes = decay * embedding_lr * frequencies / np.sqrt(grad_sq_sums[buckets])
        embeddings[buckets] = vectors - np.outer(step_sizes, grad)
        weights -= decay * softmax_lr * np.outer(error, mean_embedding)
        bias -= decay * softmax_lr * error
    return QualityModel(embeddings, weights, bias)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from full texts, joined on `doc_id`.

    Training uses a hash-based sample of at most `sample_rows` labelled documents and `sample_bytes`
    of text. Rows with a null id or an invalid label are ignored, and duplicates count once. With no
    training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    label_sample = stage(
        matched_labels.orderBy(xxhash64("doc_id"), "quality").limit(sample_rows)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    examples = texts.join(broadcast(label_sample), "doc_id").select("text", "quality")
    sample = bounded_sample(examples, sample_rows, sample_bytes)
    return train([(row.text, int(row.quality)) for row in sample])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, computed per text without a shuffle.

    A null or empty text has no features and is scored from the bias alone. Texts are never
    truncated, and identical texts get the same score. Duplicate rows are preserved, and empty input
    gives empty output. An existing `score` column is overwritten; all other columns pass through.
    """
    spark = docs.sparkSession
    # The logits are linear in the mean embedding, so each bucket's contribution can be precomputed.
    bucket_logits = model.embeddings @ (model.weights[1] - model.weights[0])
    logits_bc = spark.sparkContext.broadcast(bucket_logits)
    bias = float(model.bias[1] - model.bias[0])

    def score(texts: TextArray) -> list[np.ndarray]:
        logit_sums = np.zeros(len(texts))
        n_features = np.zeros(len(texts))
        for buckets, offsets in _extract_features(texts):
            logit_sums += segment_sum(
                logits_bc.value.take(buckets).astype(np.float64), offsets
            )
            n_features += np.diff(offsets)
        return [
            np.exp(-np.logaddexp(0, -(logit_sums / np.maximum(n_features, 1) + bias)))
        ]

    return attach(docs, make_text_udf(spark, "score double", score)(sanitized_text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter `docs` to rows that score at least `min_score`, leaving their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.where(col("score") >= min_score).select("row.*")
