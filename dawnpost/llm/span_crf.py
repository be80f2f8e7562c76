"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span features.

A token sequence is split into labelled segments. Label 0 marks a single token outside any entity.
A segmentation's score is the sum of each entity's feature weights for its label, plus a transition
weight for each pair of adjacent labels. Array axes are (sequence, start token, length - 1, label).
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import iadd
from typing import NamedTuple, Self

import numpy as np

OUTSIDE = 0

_LOG_ZERO = -1e6
_NEGLIGIBLE = 1e-5


class Segment(NamedTuple):
    """A labelled token span from `first` (inclusive) to `end` (exclusive)."""

    label: int
    first: int
    end: int


@dataclass(frozen=True)
class Candidates:
    """Feature buckets of all spans up to the maximum entity length, and which may be entities."""

    features: np.ndarray
    allowed: np.ndarray


@dataclass(frozen=True)
class SemiMarkovCRF:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Candidates, Sequence[Sequence[Segment]]]],
        n_buckets: int,
        n_labels: int,
        learning_rate: float = 0.4,
    ) -> Self:
        """Maximize the conditional likelihood of gold entities with AdaGrad, one step per batch."""
        model = cls(
            np.zeros((n_buckets, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )
        parameters = model.weights, model.transitions
        grad_sq_sums = [np.full_like(param, 0.1) for param in parameters]
        for candidates, entities in batches:
            grads = model.gradient(candidates, entities)
            for param, grad_sq_sum, (rows, grad) in zip(
                parameters, grad_sq_sums, grads
            ):
                grad_sq_sum[rows] += grad**2
                param[rows] -= learning_rate * grad / np.sqrt(grad_sq_sum[rows])
        return model

    def scores(self, candidates: Candidates) -> np.ndarray:
        scores = reduce(
            iadd, (self.weights.take(ids, axis=0) for ids in candidates.features)
        )
        scores[~candidates.allowed] = scores[..., OUTSIDE] = _LOG_ZERO
        scores[:, :, 0, OUTSIDE] = 0
        return scores

    def decode(self, candidates: Candidates) -> list[list[Segment]]:
        """Return each sequence's entities by joint Viterbi decoding of boundaries and labels."""
        scores = self.scores(candidates)
        alpha, alpha_in = self._forward(scores, np.max)
        batch_size, n_tokens, max_len, _ = scores.shape
        entities: list[list[Segment]] = [[] for _ in range(batch_size)]

        rows, end = np.arange(batch_size), np.full(batch_size, n_tokens)
        label, length_idx = (
            alpha[:, n_tokens].argmax(axis=1),
            np.arange(max_len)[:, None],
        )
        while len(rows):
            starts = np.maximum(end - 1 - length_idx, 0)
            totals = (
                alpha_in[rows, starts, label]
                + scores[rows, starts, end - 1 - starts, label]
            )
            start = end - 1 - totals.argmax(axis=0)
            segments = np.column_stack([rows, label, start, end])
            for row, *segment in segments[label != OUTSIDE].tolist():
                entities[row].insert(0, Segment(*segment))
            label = (alpha[rows, start] + self.transitions.T[label]).argmax(axis=1)
            rows, end, label = (values[start > 0] for values in (rows, start, label))
        return entities

    def gradient(
        self, candidates: Candidates, entities: Sequence[Sequence[Segment]]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return weight and transition gradients as (row indices, expected - observed counts)."""
        scores = self.scores(candidates)
        _, n_tokens, max_len, n_labels = scores.shape
        alpha, alpha_in = self._forward(scores, _logsumexp)
        log_z = _logsumexp(alpha[:, n_tokens], axis=1)[:, None, None]

        beta = np.full_like(alpha, _LOG_ZERO)
        beta[:, n_tokens] = 0
        segment_grad = np.empty_like(scores)
        transition_grad = np.zeros((n_labels, n_labels))
        for start in reversed(range(n_tokens)):
            suffix_scores = scores[:, start] + beta[:, start + 1 : start + 1 + max_len]
            segment_grad[:, start] = np.exp(
                alpha_in[:, start, None] + suffix_scores - log_z
            )
            pair_scores = self.transitions + _logsumexp(suffix_scores, axis=1)[:, None]
            transition_grad += np.exp(
                alpha[:, start, :, None] + pair_scores - log_z
            ).sum(axis=0)
            beta[:, start] = _logsumexp(pair_scores, axis=2)

        for row, gold in enumerate(entities):
            by_start = {entity.first: entity for entity in gold}
            start = 0
            prev_label = OUTSIDE
            while start < n_tokens:
                label, _, end = by_start.get(start, (OUTSIDE, start, start + 1))
                segment_grad[row, start, end - start - 1, label] -= 1
                transition_grad[prev_label, label] -= 1
                start, prev_label = end, label

        segment_grad[..., OUTSIDE] = 0
        has_grad = (
            np.abs(segment_grad) @ np.ones(n_labels, segment_grad.dtype) > _NEGLIGIBLE
        )
        rows, inverse = np.unique(
            candidates.features[:, has_grad].ravel(), return_inverse=True
        )
        feature_grads = np.tile(segment_grad[has_grad].T, len(candidates.features))
        weight_grad = np.column_stack(
            [np.bincount(inverse, grad) for grad in feature_grads]
        )
        return [(rows, weight_grad), (np.arange(n_labels), transition_grad)]

    def _forward(
        self, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward scores per position, by last label (`alpha`) and next (`alpha_in`)."""
        batch_size, n_tokens, max_len, n_labels = scores.shape
        alpha = np.full(
            (batch_size, n_tokens + max_len, n_labels), _LOG_ZERO, scores.dtype
        )
        alpha[:, 0, OUTSIDE] = 0
        alpha_in = np.empty((batch_size, n_tokens, n_labels), scores.dtype)
        for pos in range(n_tokens):
            alpha_in[:, pos] = reduce_fn(
                alpha[:, pos, :, None] + self.transitions, axis=1
            )
            length_idx = np.arange(min(max_len, pos + 1))
            prefix_scores = (
                alpha_in[:, pos - length_idx] + scores[:, pos - length_idx, length_idx]
            )
            alpha[:, pos + 1] = reduce_fn(prefix_scores, axis=1)
        return alpha, alpha_in


def _logsumexp(logarithms: np.ndarray, axis: int) -> np.ndarray:
    logarithms = logarithms.swapaxes(0, axis).copy()
    max_log = logarithms.max(axis=0)
    log_sum = (
        np.log(np.exp(np.maximum(logarithms - max_log, -50)).sum(axis=0)) + max_log
    )
    return log_sum.T if axis == 2 else log_sum
