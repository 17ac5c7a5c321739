"""Byte-level BPE encoding and decoding, implemented as a binary tree reduction.

Encoded spans form a monoid: joining two adjacent spans gives the encoding of their concatenated text. Each text
is therefore split into fixed-size leaves, regardless of word boundaries. The leaves are encoded independently
and siblings are joined bottom-up. Each tree level is vectorised across the whole batch.

A join re-encodes only a window around the split point. This is sufficient because a token sequence is the
encoding of its bytes if and only if every adjacent token pair is the encoding of its own bytes: the first merge
to cross a token boundary in the full sequence would also occur within that pair. Once the first and last tokens
of the re-encoded window are unchanged, every adjacent pair is valid and nothing outside the window can change.
The window doubles until that holds. Merges never cross a pre-tokenization (piece) boundary, so a window edge
on such a boundary is also stable.

Decoding uses the same kind of tree with a simpler monoid. Each list of ids is split into leaves, the leaves are
decoded independently, and siblings are concatenated level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from porchlight.llm import arrays
from porchlight.llm.batches import Columns, annotate
from porchlight.llm.bpe_vocabulary import INSIDE_TOKEN, Vocabulary
from porchlight.llm.tables import text_bytes

LEAF_BYTES = 1024
LEAF_TOKENS = 256

_INITIAL_RADIUS = 8
_MAX_BATCH_BYTES = 4 * 2**20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns. Special token strings are encoded as ordinary text.

    Rows are encoded independently; null or empty text yields no tokens. See the package docs for other columns.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(texts: pa.Array) -> Columns:
        token_ids = encode_batch(broadcast_vocab.value, texts, leaf_bytes)
        return {"token_ids": token_ids, "n_tokens": token_ids.value_lengths()}

    return annotate(docs, text_bytes(), tokenize, "token_ids array<int>, n_tokens long")


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, leaf_tokens: int = LEAF_TOKENS
) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, which is null if the list is null or has an unknown id."""
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def detokenize(token_ids: pa.ListArray) -> Columns:
        return {"decoded": decode_batch(broadcast_vocab.value, token_ids, leaf_tokens)}

    return annotate(encoded, col("token_ids"), detokenize, "decoded binary")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Encode and then decode in a single UDF, so each task needs one Python worker instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> Columns:
        ids = encode_batch(broadcast_vocab.value, texts, leaf_bytes)
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "decoded": decode_batch(broadcast_vocab.value, ids),
        }

    return annotate(
        docs,
        text_bytes(),
        round_trip,
        "token_ids array<int>, n_tokens long, decoded binary",
    )


def encode_batch(
    vocabulary: Vocabulary, texts: pa.Array, leaf_bytes: int = LEAF_BYTES
) -> pa.ListArray:
    data, offsets = arrays.flat_bytes(texts)
    n_leaves = -(-np.diff(offsets) // leaf_bytes)
    text_idx = np.repeat(np.arange(len(n_leaves)), n_leaves)
    leaf_idx = arrays.concat_ranges(np.zeros_like(n_leaves), n_leaves)
    starts = offsets[text_idx] + leaf_idx * leaf_bytes
    text_ends = offsets[text_idx + 1]
    tree = _TreeReduction.of_leaves(
        vocabulary, data, vocabulary.piece_starts(data, offsets), starts
    )
    width = 1
    while (is_right_child := leaf_idx % (2 * width) == width).any():
        splits = starts[is_right_child]
        child_bytes = width * leaf_bytes
        tree.join(
            splits - child_bytes,
            splits,
            np.minimum(splits + child_bytes, text_ends[is_right_child]),
        )
        width *= 2
    token_starts = np.flatnonzero(tree.token_at[:-1] != INSIDE_TOKEN)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), tree.token_at[token_starts]
    )


def decode_batch(
    vocabulary: Vocabulary, token_ids: pa.ListArray, leaf_tokens: int = LEAF_TOKENS
) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = arrays.lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    )
    n_leaves = np.maximum(-(-np.diff(offsets) // leaf_tokens), 1)
    text_idx = np.repeat(np.arange(len(n_leaves)), n_leaves)
    node_idx = arrays.concat_ranges(np.zeros_like(n_leaves), n_leaves)
    nodes = _decode_leaves(
        vocabulary, ids, np.append(offsets[text_idx] + node_idx * leaf_tokens, len(ids))
    )
    while len(nodes) > len(token_ids):
        nodes, node_idx = _joined_neighbours(nodes, node_idx)
    return arrays.null_where(token_ids.is_null(), nodes)


def _decode_leaves(
    vocabulary: Vocabulary, ids: np.ndarray, edges: np.ndarray
) -> pa.Array:
    """Decode each leaf to bytes. A leaf with an unknown id becomes null, which propagates to its ancestors."""
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    data, token_offsets = arrays.flat_bytes(tokens)
    has_unknown_id = arrays.list_counts(np.asarray(tokens.is_null()), edges) > 0
    return arrays.null_where(
        has_unknown_id, arrays.binary_array(data, token_offsets[edges])
    )


def _joined_neighbours(
    nodes: pa.Array, place: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Concatenate siblings to build the next level of every tree.

    `place` is each node's index within its text. An unpaired last node is carried up unchanged.
    """
    left = np.flatnonzero(place % 2 == 0)
    right = np.where(np.append(place, 0)[left + 1] % 2 == 1, left + 1, len(nodes))
    nodes = pa.concat_arrays([nodes, pa.array([b""])])
    return (
        pc.binary_join_element_wise(nodes.take(left), nodes.take(right), b""),
        place[left] // 2,
    )


@dataclass(frozen=True)
class _TreeReduction:
    """Tree reduction state for one batch. `token_at` holds the encodings of all nodes at the current level."""

    vocabulary: Vocabulary
    data: np.ndarray
    piece_starts: np.ndarray
    token_at: np.ndarray

    @classmethod
    def of_leaves(
        cls,
        vocabulary: Vocabulary,
        data: np.ndarray,
        piece_starts: np.ndarray,
        leaf_starts: np.ndarray,
    ) -> _TreeReduction:
        is_boundary = piece_starts.copy()
        edges = np.append(leaf_starts, len(data))
        is_boundary[edges] = True
        token_at = np.zeros(len(data) + 1, np.int32)
        for leaf_slice in arrays.slice_by_budget(np.diff(edges), _MAX_BATCH_BYTES):
            start = edges[leaf_slice.start]
            end = edges[leaf_slice.stop]
            token_at[start:end] = vocabulary.merge(
                data[start:end], np.flatnonzero(is_boundary[start : end + 1])
            )
        return cls(vocabulary, data, piece_starts, token_at)

    def join(self, lows: np.ndarray, splits: np.ndarray, highs: np.ndarray) -> None:
        """Join each pair of sibling nodes `[low, split)` and `[split, high)` in place."""
        pending = ~self.piece_starts[splits]
        radius = _INITIAL_RADIUS
        while pending.any():
            lows = lows[pending]
            splits = splits[pending]
            highs = highs[pending]
            starts = self._token_boundary(np.maximum(splits - radius, lows), -1)
            ends = self._token_boundary(np.minimum(splits + radius, highs), +1)
            window = arrays.concat_ranges(starts, ends - starts)
            offsets = arrays.lengths_to_offsets(ends - starts)
            is_boundary = np.append(self.piece_starts[window], True)
            is_boundary[offsets] = True
            reencoded = self.vocabulary.merge(
                self.data[window], np.flatnonzero(is_boundary)
            )
            last_starts = self._token_boundary(ends - 1, -1)
            same_first = reencoded[offsets[:-1]] == self.token_at[starts]
            same_last = (
                reencoded[offsets[:-1] + last_starts - starts]
                == self.token_at[last_starts]
            )
            left_stable = same_first | (starts == lows) | self.piece_starts[starts]
            right_stable = same_last | (ends == highs) | self.piece_starts[ends]
            pending = ~(left_stable & right_stable)
            radius = 2 * radius
            is_stable = np.repeat(~pending, ends - starts)
            self.token_at[window[is_stable]] = reencoded[is_stable]

    def _token_boundary(self, places: np.ndarray, step: int) -> np.ndarray:
        while (inside := self.token_at[places] == INSIDE_TOKEN).any():
            places = places + step * inside
        return places
