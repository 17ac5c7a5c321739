"""Top-k inner product search within score ranges (windows) over blocks of integer vectors.

A block's *zone map* holds min/max statistics for its dimensions, ids and labels. Interval arithmetic turns these
into bounds on an anchor's score against any row in the block: positive anchor components use one end of their
dimension's range, and negative components use the other. A window scans a block only if it overlaps those
bounds. Once a window is full, its floor is raised to its lowest retained score, which prunes more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from porchlight.llm import arrays
from porchlight.llm.batches import Columns

ZONE_MAP_SCHEMA = (
    "least_id long, least_label long, greatest_label long, lows binary, highs binary"
)
CONTENT_SCHEMA = "ids binary, labels binary, vectors binary"

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

_ANCHOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorSpace:
    """Table-wide bounds of each dimension, which determine the dtypes used to store and multiply vectors."""

    lows: np.ndarray
    highs: np.ndarray

    @cached_property
    def greatest_score(self) -> int:
        return sum(max_abs**2 for max_abs in self._reach.tolist())

    @cached_property
    def stored_type(self) -> np.dtype:
        return np.min_scalar_type(-int(self._reach.max()) - 1)

    @property
    def exact_type(self) -> type:
        """The fastest dtype that represents every inner product exactly."""
        return (
            np.float32
            if self.greatest_score < 2**24
            else np.float64 if self.greatest_score < 2**53 else np.int64
        )

    def packed(self, vectors: np.ndarray) -> pa.Array:
        return arrays.binary_array(
            vectors.astype(self.stored_type),
            np.arange(len(vectors) + 1) * len(self.lows),
        )

    def unpacked(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a binary column into a matrix with one vector per row."""
        return (
            arrays.flat_bytes(column)[0]
            .view(self.stored_type)
            .reshape(-1, len(self.lows))
            .astype(self.exact_type)
        )

    @property
    def _reach(self) -> np.ndarray:
        return np.maximum(-self.lows, self.highs)


@dataclass(frozen=True)
class VectorRows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, space: VectorSpace) -> VectorRows:
        return cls(
            rows["id"].to_numpy(),
            rows["label"].to_numpy(),
            space.unpacked(rows["vector"]),
        )

    @classmethod
    def of_block(cls, block: pa.Table, space: VectorSpace) -> VectorRows:
        ids, labels = (
            arrays.flat_bytes(block[name])[0].view(np.int64)
            for name in ("ids", "labels")
        )
        return cls(ids, labels, space.unpacked(block["vectors"]))

    def as_block(self, space: VectorSpace) -> Columns:
        """Serialize to a single row with the columns of `ZONE_MAP_SCHEMA` and `CONTENT_SCHEMA`."""
        return {
            "least_id": [self.ids.min()],
            "least_label": [self.labels.min()],
            "greatest_label": [self.labels.max()],
            "lows": space.packed(self.vectors.min(axis=0, keepdims=True)),
            "highs": space.packed(self.vectors.max(axis=0, keepdims=True)),
            "ids": [self.ids.tobytes()],
            "labels": [self.labels.tobytes()],
            "vectors": [self.vectors.astype(space.stored_type).tobytes()],
        }


class WindowSearch:
    """Finds the top `limit` rows in each anchor window, ordered by score descending, then id ascending.

    Anchors have an `id`, a `label`, a `vector`, and `windows` with a `tag` and inclusive `floor` and `ceiling`
    bounds. With `same_label`, candidates are the other rows with the anchor's label; otherwise they are the
    rows with any other label.
    """

    def __init__(
        self, anchors: pa.Table, space: VectorSpace, same_label: bool, limit: int
    ) -> None:
        self.space = space
        self.same_label = same_label
        self.limit = limit
        self.anchors = VectorRows.of(anchors, space)
        windows = anchors["windows"].combine_chunks()
        self.owner = np.repeat(np.arange(len(anchors)), windows.value_lengths())
        self.tag, self.floor, self.ceiling = (
            np.array(field) for field in windows.flatten().flatten()
        )
        # Tie-breaker: a row scoring exactly a full window's floor must not have a higher id than its last row.
        self.last_id = np.full(len(self.owner), HIGHEST)
        self.scores, self.ids = (
            np.full((len(self.owner), limit), sentinel)
            for sentinel in (LOWEST, HIGHEST)
        )
        self.signed_parts = np.hstack(
            [np.maximum(self.anchors.vectors, 0), np.minimum(self.anchors.vectors, 0)]
        )

    def readers(self, zone_maps: pa.Table) -> Iterator[np.ndarray]:
        """For each block, yield the indices of the windows that cannot prune it given their current bounds."""
        anchor_labels = self.anchors.labels
        block_stats = (
            zone_maps[name].to_pylist()
            for name in ("least_id", "least_label", "greatest_label")
        )
        vector_bounds = (
            self.space.unpacked(zone_maps[name]) for name in ("lows", "highs")
        )
        for min_id, min_label, max_label, lows, highs in zip(
            *block_stats, *vector_bounds
        ):
            if self.same_label:
                label_may_match = (min_label <= anchor_labels) & (
                    anchor_labels <= max_label
                )
            else:
                label_may_match = (anchor_labels != min_label) | (
                    anchor_labels != max_label
                )
            corners = np.column_stack([np.append(lows, highs), np.append(highs, lows)])
            lower, upper = (self.signed_parts @ corners).astype(np.int64)[self.owner].T
            passes_floor = (upper > self.floor) | (
                (upper == self.floor) & (min_id <= self.last_id)
            )
            yield np.flatnonzero(
                label_may_match[self.owner] & (lower <= self.ceiling) & passes_floor
            )

    def scan(self, blocks: pa.Table) -> Columns:
        """Scan the blocks and return the `anchor`, `tag`, `score` and `id` of each window's top rows."""
        for block_idx, windows in enumerate(self.readers(blocks)):
            if len(windows):
                rows = VectorRows.of_block(blocks.slice(block_idx, 1), self.space)
                for batch_slice in arrays.slice_by_budget(
                    arrays.is_run_start(self.owner[windows]), _ANCHOR_BATCH_SIZE
                ):
                    self._read(rows, windows[batch_slice])
        window_idx, rank = np.nonzero(self.scores != LOWEST)
        anchor_ids = self.anchors.ids[self.owner[window_idx]]
        tags = self.tag[window_idx]
        return {
            "anchor": anchor_ids,
            "tag": tags,
            "score": self.scores[window_idx, rank],
            "id": self.ids[window_idx, rank],
        }

    def _read(self, rows: VectorRows, windows: np.ndarray) -> None:
        run_starts = np.flatnonzero(arrays.is_run_start(self.owner[windows]))
        anchors = self.owner[windows[run_starts]]
        score_matrix = self.anchors.vectors[anchors] @ rows.vectors.T
        min_floor = np.minimum.reduceat(self.floor[windows], run_starts).astype(
            score_matrix.dtype
        )
        anchor_idx, row_idx = np.divmod(
            np.flatnonzero(score_matrix >= min_floor[:, None]), len(rows.ids)
        )
        is_candidate = (
            self.anchors.labels[anchors[anchor_idx]] == rows.labels[row_idx]
        ) == self.same_label
        is_candidate &= self.anchors.ids[anchors[anchor_idx]] != rows.ids[row_idx]
        anchor_idx = anchor_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        counts = np.diff(run_starts, append=len(windows))[anchor_idx]
        window_idx = windows[arrays.concat_ranges(run_starts[anchor_idx], counts)]
        scores = np.repeat(score_matrix[anchor_idx, row_idx].astype(np.int64), counts)
        ids = np.repeat(rows.ids[row_idx], counts)
        passes_floor = (scores > self.floor[window_idx]) | (
            (scores == self.floor[window_idx]) & (ids <= self.last_id[window_idx])
        )
        in_range = passes_floor & (scores <= self.ceiling[window_idx])
        self._keep_best(window_idx[in_range], scores[in_range], ids[in_range])

    def _keep_best(
        self, window_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated_windows = arrays.distinct(window_idx)
        window_idx = np.append(np.repeat(updated_windows, self.limit), window_idx)
        scores = np.append(self.scores[updated_windows], scores)
        ids = np.append(self.ids[updated_windows], ids)
        order = np.lexsort((ids, -scores, window_idx))
        top_k_idx = order[
            np.searchsorted(window_idx[order], updated_windows)[:, None]
            + np.arange(self.limit)
        ]
        self.scores[updated_windows], self.ids[updated_windows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
        full_windows = updated_windows[self.scores[updated_windows, -1] != LOWEST]
        self.floor[full_windows], self.last_id[full_windows] = (
            self.scores[full_windows, -1],
            self.ids[full_windows, -1],
        )
