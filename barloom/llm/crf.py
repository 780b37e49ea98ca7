"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Each token has one feature ID per feature template: ``features`` has a row per template and a
column per token. Sequences are delimited by the offsets in ``bounds``.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from barloom.llm.arrays import enumerate_segments, sizes_to_offsets
from barloom.llm.optimize import minimize


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights per feature and label, and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        shape: tuple[int, int],
        penalty: float = 0.1,
    ) -> "Crf":
        """Fit by L2-regularised maximum likelihood. ``shape`` is ``(n_features, n_labels)``."""
        order, steps = _order_by_timestep(bounds)
        features, labels = features[:, order], labels[order]
        observed = np.zeros((shape[1], shape[1]))
        for prev, curr in steps:
            np.add.at(observed, (labels[prev], labels[curr]), 1)
        one_hot = np.eye(shape[1])[labels]
        indices = (features[:, :, None] * shape[1] + np.arange(shape[1])).reshape(
            len(features), -1
        )

        def unpack(params: np.ndarray) -> "Crf":
            return cls(*np.split(params.reshape(-1, shape[1]), [shape[0]]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            scores = model._scores(features)
            log_partition, marginals, expected = model._forward_backward(scores, steps)
            gold_score = (scores * one_hot).sum() + (model.transitions * observed).sum()
            errors = (marginals - one_hot).ravel()
            weight_gradient = sum(
                np.bincount(row, errors, model.weights.size) for row in indices
            )
            gradient = (
                np.append(weight_gradient, expected - observed) + penalty * params
            )
            return (
                log_partition - gold_score + penalty / 2 * (params @ params),
                gradient,
            )

        return unpack(
            minimize(objective, sum(shape) * shape[1], 1e-3).astype(np.float32)
        )

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi. Ties go to the lower label."""
        order, steps = _order_by_timestep(bounds)
        scores = np.ascontiguousarray(self._scores(features.take(order, axis=1)).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        for prev, curr in reversed(steps):
            scores[:, prev] += self.transitions[:, scores[:, curr].argmax(axis=0)]
        labels = np.empty(len(order), np.int64)
        labels[order] = scores.argmax(axis=0)
        return labels

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.weights.take(row, axis=0)
        return scores

    def _forward_backward(
        self, scores: np.ndarray, steps: list[tuple[slice, slice]]
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, token marginals and expected transition counts."""
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores)
        transitions = np.exp(self.transitions)
        scales = emissions.sum(axis=1, keepdims=True)
        forward = emissions / scales
        backward = np.ones_like(emissions)
        for prev, curr in steps:
            unscaled = forward[prev] @ transitions * emissions[curr]
            scales[curr] = unscaled.sum(axis=1, keepdims=True)
            forward[curr] = unscaled / scales[curr]
        expected = np.zeros_like(transitions)
        for prev, curr in reversed(steps):
            message = emissions[curr] * backward[curr] / scales[curr]
            backward[prev] = message @ transitions.T
            expected += forward[prev].T @ message
        return (
            np.log(scales).sum() + max_scores.sum(),
            forward * backward,
            expected * transitions,
        )


def _order_by_timestep(
    bounds: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Order tokens by timestep, then by descending sequence length.

    Returns the token order and, for each timestep after the first, two equal-length slices that
    select the previous tokens and the current tokens.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    timestep, batch_idx = enumerate_segments(batch_sizes)
    batch_pairs = pairwise(
        zip(sizes_to_offsets(batch_sizes).tolist(), batch_sizes.tolist())
    )
    steps = [
        (slice(a, a + size), slice(b, b + size)) for (a, _), (b, size) in batch_pairs
    ]
    return bounds[longest_first[batch_idx]] + timestep, steps
