"""A maximum-entropy next-token model with hashed features and a class-factored softmax.

Outcomes are the cells of a 3-D array indexed by a word's class, subclass and slot.

    P(cell | history) = P(class | history) * P(subclass | class, history) * P(slot | class, subclass, history)

Each factor is its prior times the exponential of the summed active feature weights, normalized along one
axis. Each context feature hashes to a row of the weight matrix, with one weight per outcome. See Goodman, "Classes
for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models" (2011).

Training uses ranking-based noise-contrastive estimation, with one negative sample drawn from the prior for each
true outcome. This avoids computing the normalizer and converges to the same weights as maximum likelihood
(Ma and Collins, 2018). Scoring uses exact normalization.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from porchlight.llm import arrays


class Feature(NamedTuple):
    """A context feature over the preceding words at the given `distances`, or their classes if `of_classes` is set."""

    distances: tuple[int, ...]
    of_classes: bool = False


BIGRAM = Feature((1,))
TRIGRAM = Feature((1, 2))
SKIP = Feature((2,))

# Features for each factor. Class features remain informative when the context words are rare.
FEATURES = (
    (
        BIGRAM,
        TRIGRAM,
        SKIP,
        Feature((1,), True),
        Feature((2,), True),
        Feature((3,), True),
    ),
    (BIGRAM, SKIP, Feature((1,), True), Feature((2,), True)),
    (BIGRAM,),
)

_START_OF_TEXT = 2**64 - 1
_TOKENS_PER_BATCH = 1024
_LEARNING_RATE = 0.35
_RIDGE = 2.0
_MAX_WEIGHT = 8.0


class Tokens(NamedTuple):
    """The word hash and cell of each token in a batch of texts. `offsets` marks the text boundaries."""

    words: np.ndarray
    cells: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with per-cell prior counts in `mass`. With all-zero `weights` it equals the prior."""

    mass: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, prior_counts: np.ndarray, hash_bits: int) -> MaxEnt:
        return cls(
            prior_counts,
            np.zeros(
                (max(2**hash_bits // len(prior_counts), 2), len(prior_counts)),
                np.float32,
            ),
        )

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the probability of each token's cell given the preceding tokens in its text."""
        result = np.ones(len(tokens.cells))
        for priors, (feature_rows, parent, outcome) in zip(
            self._priors, self.factors(tokens)
        ):
            for start in range(0, len(result), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                scores = priors.take(parent[batch], axis=0)
                for rows in feature_rows:
                    scores *= self._exp_weights.take(rows[batch], axis=0)
                result[batch] *= scores[
                    np.arange(len(scores)), outcome[batch]
                ] / np.einsum("ij->i", scores)
        return result

    def add_derivatives(
        self, tokens: Tokens, seeds: np.ndarray, out: np.ndarray
    ) -> None:
        """Accumulate the gradient and curvature for `tokens` into the two columns of `out`.

        `seeds` holds one hash per token, used for negative sampling.
        """
        # View each (gradient, curvature) pair as a complex number to update both in one memory access.
        weights = self.weights.ravel()
        accumulator = out.view(np.complex64).ravel()
        for cdfs, (feature_rows, parent, outcome) in zip(
            self._cumulative_priors, self.factors(tokens)
        ):
            seeds = arrays.mix(seeds)
            negative = _sample_categorical(cdfs, parent, seeds)
            valid_indices = np.flatnonzero(negative != outcome)
            row_offsets = [
                rows[valid_indices] * len(self.mass) for rows in feature_rows
            ]
            outcome, negative = outcome[valid_indices], negative[valid_indices]
            margin = sum(
                weights[offset + outcome] - weights[offset + negative]
                for offset in row_offsets
            )
            error = (1 - np.tanh(margin / 2)) / 2
            curvature = error * (1 - error) * np.complex64(1j)
            for columns, derivatives in (
                (outcome, curvature + error),
                (negative, curvature - error),
            ):
                for offset in row_offsets:
                    np.add.at(accumulator, offset + columns, derivatives)

    def updated(self, derivatives: np.ndarray) -> MaxEnt:
        """Return the model after one damped diagonal Newton step.

        L2 regularization keeps the weights of rare features near zero.
        """
        gradient, curvature = np.moveaxis(
            derivatives.reshape(*self.weights.shape, 2), -1, 0
        )
        step = _LEARNING_RATE * np.clip(
            (gradient - _RIDGE * self.weights) / (curvature + _RIDGE), -2, 2
        )
        return replace(
            self, weights=np.clip(self.weights + step, -_MAX_WEIGHT, _MAX_WEIGHT)
        )

    def factors(
        self, tokens: Tokens
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each axis, yield every token's active weight rows, flat index over the preceding axes, and outcome."""
        axis_size = len(self.mass)
        num_buckets = len(self.weights) // 2
        classes = (tokens.cells // axis_size**2).astype(np.uint64)
        contexts = {
            feature: _hash_context(
                classes if feature.of_classes else tokens.words,
                tokens.offsets,
                feature.distances,
            )
            for feature in set().union(*FEATURES)
        }
        for axis, features in enumerate(FEATURES):
            parent, outcome = np.divmod(
                tokens.cells // axis_size ** (2 - axis), axis_size
            )
            salt = (parent + axis * axis_size**2).astype(np.uint64)
            # Reserve half of the rows for class features to avoid hash collisions with the many rare word features.
            feature_rows = [
                _hash_to_bucket(contexts[feature] + salt, num_buckets)
                + num_buckets * feature.of_classes
                for feature in features
            ]
            yield feature_rows, parent, outcome

    @cached_property
    def _priors(self) -> list[np.ndarray]:
        axis_size = len(self.mass)
        totals = (
            self.mass.reshape(axis_size**axis, axis_size, -1).sum(axis=2)
            for axis in range(3)
        )
        return [
            (total / total.sum(axis=1, keepdims=True)).astype(np.float32)
            for total in totals
        ]

    @cached_property
    def _cumulative_priors(self) -> list[np.ndarray]:
        return [
            sums / sums[:, -1:]
            for sums in (priors.cumsum(axis=1) for priors in self._priors)
        ]

    @cached_property
    def _exp_weights(self) -> np.ndarray:
        return np.exp(self.weights)


def _hash_context(
    values: np.ndarray, offsets: np.ndarray, distances: tuple[int, ...]
) -> np.ndarray:
    """Hash each token's context: the `distances` and the preceding values at those distances."""
    context = np.zeros(len(values), np.uint64)
    for distance in distances:
        lagged = np.roll(values, distance)
        lagged[
            arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), distance))
        ] = _START_OF_TEXT
        context = (
            (context + distance) * arrays.GOLDEN_RATIO_64 + lagged
        ) * arrays.GOLDEN_RATIO_64
    return arrays.mix(context)


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in `[0, num_buckets)`."""
    return ((hashes * arrays.GOLDEN_RATIO_64 >> 32) * num_buckets >> 32).astype(
        np.int32
    )


def _sample_categorical(
    cdfs: np.ndarray, row_indices: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample one outcome per seed by binary search over the selected row of cumulative probabilities."""
    num_outcomes = cdfs.shape[1]
    quantile = (seeds >> 40).astype(np.float32) / 2**24
    row_start = row_indices * num_outcomes
    index = row_start.copy()
    last_index = row_start + num_outcomes - 1
    for bit in reversed(range((num_outcomes - 1).bit_length())):
        index += (
            cdfs.take(np.minimum(index + (2**bit - 1), last_index)) <= quantile
        ) * np.int32(2**bit)
    return index - row_start
