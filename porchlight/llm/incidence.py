"""Sparse binary matrices, multiplied within a single task of the Jaccard join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from porchlight.llm import arrays

MAX_BATCH_CELLS = 2**20

# A column that contributes to this fraction of a tile's cells is cheaper to multiply densely than pairwise.
_DENSITY_THRESHOLD = 1 / 256


@dataclass(frozen=True)
class IncidenceMatrix:
    """A compressed sparse row (CSR) binary matrix: each row's nonzero `columns`, delimited by `offsets`."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpacked(cls, rows: pa.ChunkedArray) -> IncidenceMatrix:
        data, offsets = arrays.flat_bytes(rows)
        return cls(data.view(np.uint64), offsets // 8)

    @classmethod
    def of_lists(cls, rows: pa.ChunkedArray) -> IncidenceMatrix:
        lists = rows.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            arrays.lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def packed(self) -> pa.Array:
        return arrays.binary_array(self.columns, self.offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return arrays.parent_indices(self.offsets)

    def with_entries(self, indices: np.ndarray) -> IncidenceMatrix:
        """Return the same rows, keeping only the entries at the given ascending indices."""
        return IncidenceMatrix(
            self.columns[indices], np.searchsorted(indices, self.offsets)
        )

    def without_repeats(self) -> IncidenceMatrix:
        """Return a copy with each row's columns sorted and deduplicated."""
        sorted_columns = self.columns.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_columns[start:end].sort()
        is_first = arrays.is_run_start(sorted_columns)
        is_first[self.offsets[self.offsets < len(sorted_columns)]] = True
        return IncidenceMatrix(sorted_columns, self.offsets).with_entries(
            np.flatnonzero(is_first)
        )

    def overlaps(
        self, left_batches: Iterable[np.ndarray], right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each batch of rows times the transpose of the `right` rows: the shared column count per pair."""
        column_codes, representatives = arrays.factorize(self.columns)
        right_transposed = self._transposed(right, column_codes, len(representatives))
        for left in left_batches:
            yield self._transposed(left, column_codes, len(representatives))._times(
                right_transposed, len(left), len(right)
            )

    def _times(self, other: IncidenceMatrix, height: int, width: int) -> np.ndarray:
        """Sum the outer products of the corresponding rows of two transposed matrices."""
        product = np.zeros((height, width), np.int64)
        pair_counts = self.sizes * other.sizes
        is_dense = pair_counts >= _DENSITY_THRESHOLD * product.size
        dense = np.flatnonzero(is_dense & (pair_counts > 0))
        sparse = np.flatnonzero(~is_dense & (pair_counts > 0))
        for batch in arrays.slice_by_budget(
            np.full(len(dense), max(height, width)), MAX_BATCH_CELLS
        ):
            product += (
                self._dense(dense[batch], height).T @ other._dense(dense[batch], width)
            ).astype(np.int64)
        for batch in arrays.slice_by_budget(pair_counts[sparse], MAX_BATCH_CELLS):
            shared = np.repeat(sparse[batch], self.sizes[sparse[batch]])
            flat_indices = np.repeat(
                self._entries(sparse[batch]), other.sizes[shared]
            ) * width + other._entries(shared)
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
        return product

    def _transposed(
        self, rows: np.ndarray, column_codes: np.ndarray, width: int
    ) -> IncidenceMatrix:
        """Transpose the selected rows, mapping each column code to the positions in `rows` that contain it."""
        selected_codes = column_codes[
            arrays.concat_ranges(self.offsets[rows], self.sizes[rows])
        ]
        positions = np.repeat(np.arange(len(rows)), self.sizes[rows])
        return IncidenceMatrix(
            positions[np.argsort(selected_codes)],
            arrays.lengths_to_offsets(np.bincount(selected_codes, minlength=width)),
        )

    def _entries(self, rows: np.ndarray) -> np.ndarray:
        return self.columns[arrays.concat_ranges(self.offsets[rows], self.sizes[rows])]

    def _dense(self, rows: np.ndarray, width: int) -> np.ndarray:
        matrix = np.zeros((len(rows), width), np.float32)
        matrix[
            np.repeat(np.arange(len(rows)), self.sizes[rows]), self._entries(rows)
        ] = 1
        return matrix


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each row's root (the smallest row in its connected component) after adding `src`-`dst` edges."""
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
