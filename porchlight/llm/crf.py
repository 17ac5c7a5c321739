"""Linear-chain conditional random field (CRF) for labelling the words in a batch of texts.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). A word's features are its prefixes
and suffixes, its byte trigrams, the word itself, and the set of lexicons that contain it. Features are hashed
into a fixed-size table and computed once per distinct word in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from porchlight.llm import arrays
from porchlight.llm.words import Words, leading_bytes

_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = 3
_WEIGHT_STEP = 0.1
_TRANSITION_STEP = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Maps the hash of each frequent word to a hash of the set of labels for which it is frequent."""

    words: np.ndarray
    label_sets: np.ndarray


@dataclass(frozen=True)
class Crf:
    """CRF model. `weights` is indexed by [label, hashed feature] and `transitions` by [from label, to label]."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, lexicon: Lexicon, n_labels: int, vector: np.ndarray) -> Crf:
        transitions, weights = np.split(
            vector.astype(np.float32), [n_labels * n_labels]
        )
        return cls(
            lexicon,
            weights.reshape(n_labels, -1),
            transitions.reshape(n_labels, n_labels),
        )

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.transitions.ravel(), self.weights.ravel()])

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on the word's full text."""
        return forward_backward(
            self._potentials(_Features.of(words, self)), words.offsets, self.transitions
        )[0]

    def learn(self, words: Words, labels: np.ndarray, accumulator: Crf) -> None:
        """Take one in-place AdaGrad step on the label log-likelihood. `accumulator` sums the squared gradients."""
        features = _Features.of(words, self)
        marginals, expected_transitions = forward_backward(
            self._potentials(features), words.offsets, self.transitions
        )
        codes, unique_indices = arrays.factorize(features.hashed)
        active = features.hashed[unique_indices]
        for label, marginal in enumerate(marginals):
            residuals = np.bincount(features.word_types, (labels == label) - marginal)
            gradient = np.bincount(codes, residuals[features.of_type])
            accumulator.weights[label, active] += gradient**2
            self.weights[label, active] += (
                _WEIGHT_STEP * gradient / np.sqrt(accumulator.weights[label, active])
            )
        gradient = -expected_transitions
        bigram_starts = np.flatnonzero(words.fits(2))
        np.add.at(gradient, (labels[bigram_starts], labels[bigram_starts + 1]), 1)
        accumulator.transitions[:] += gradient**2
        self.transitions[:] += (
            _TRANSITION_STEP * gradient / np.sqrt(accumulator.transitions)
        )

    def _potentials(self, features: _Features) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(features.of_type, row[features.hashed])
                for row in self.weights
            ],
            np.float32,
        )
        return np.exp(scores - scores.max(axis=0)).take(features.word_types, axis=1)


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the marginals and expected label transition counts for a batch of sequences.

    All sequences are processed together in a time-major layout, longest first, so the sequences still active
    at any position form a contiguous slice.
    """
    lengths = np.diff(offsets)
    transition_potentials = np.exp(transitions)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    position = np.repeat(np.arange(len(n_active)), n_active)
    order = (
        offsets[np.argsort(-lengths, kind="stable")][
            arrays.concat_ranges(np.zeros_like(n_active), n_active)
        ]
        + position
    )
    emissions = potentials.take(order, axis=1)
    columns = [
        slice(start, end)
        for start, end in pairwise(arrays.lengths_to_offsets(n_active).tolist())
    ]
    steps = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(columns)
    ]
    forward = emissions.copy()
    scale = emissions.sum(axis=0)
    forward /= scale
    for prev, curr in steps:
        alpha = (transition_potentials.T @ forward[:, prev]) * emissions[:, curr]
        scale[curr] = total = np.add.reduce(alpha)
        forward[:, curr] = alpha / total
    # From here on, each column of `emissions` accumulates the evidence from its position to the end of the sequence.
    backward = np.ones_like(emissions)
    emissions /= scale
    for prev, curr in reversed(steps):
        backward[:, prev] = beta = transition_potentials @ emissions[:, curr]
        emissions[:, prev] *= beta
    curr_idx = np.flatnonzero(position)
    prev_idx = curr_idx - n_active[position[curr_idx] - 1]
    expected_transitions = transition_potentials * (
        forward.take(prev_idx, axis=1) @ emissions.take(curr_idx, axis=1).T
    )
    forward *= backward
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward / forward.sum(axis=0)).take(
        inverse_order, axis=1
    ), expected_transitions


@dataclass(frozen=True)
class _Features:
    """Sparse features per word type (distinct word).

    `word_types` maps each word to its type. Feature `hashed[i]` belongs to type `of_type[i]`.
    """

    word_types: np.ndarray
    hashed: np.ndarray
    of_type: np.ndarray

    @classmethod
    def of(cls, words: Words, crf: Crf) -> _Features:
        word_types, unique_indices = arrays.factorize(words.hashes)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        hashes = words.hashes[unique_indices]
        values = [
            hashes,
            arrays.look_up(hashes, crf.lexicon.words, crf.lexicon.label_sets).view(
                np.uint64
            ),
        ]
        for size in _AFFIX_BYTES:
            sizes = np.minimum(ends - starts, size)
            values += [
                leading_bytes(words.data, starts, sizes),
                leading_bytes(words.data, ends - sizes, sizes),
            ]
        type_ids = np.arange(len(unique_indices))
        ngram_counts = np.maximum(ends - starts - _GRAM_BYTES + 1, 0)
        feature_word_types = np.concatenate(
            [np.tile(type_ids, len(values)), np.repeat(type_ids, ngram_counts)]
        )
        values.append(
            leading_bytes(
                words.data, arrays.concat_ranges(starts, ngram_counts), _GRAM_BYTES
            )
        )
        hashed = np.concatenate(
            [
                arrays.mix(value * arrays.GOLDEN_RATIO_64 + salt)
                for salt, value in enumerate(values)
            ]
        )
        return cls(
            word_types,
            hashed.view(np.int64) & (crf.weights.shape[1] - 1),
            feature_word_types,
        )
