"""An exact Jaccard self-join, computed as a blocked product of the sparse document-by-shingle matrix.

Each entry of A @ A.T is the overlap of two documents. A set of n shingles can only reach similarity t with
an overlap of at least t * n, and that bound determines which parts of the product are computed:

1. Prune columns with a single entry, which add no overlap, then rows left with fewer than t * n entries.
2. Deduplicate rows that are now identical and had the same original size. A group of exact duplicates, or of
   pages that fill the same template with unique words, then costs the same as one document.
3. Apply prefix filtering. With columns sorted rarest first, two linked rows share a column within the first
   n - t * n + 1 of each. Each column belongs to the *panel* of the smallest row containing it, and a row is
   assigned to the panels of its prefix. Near duplicates span few panels, so row replication stays low.
4. Split each panel's rows into blocks of bounded size. Each pair of blocks is one *tile* of the product.
   A tile outputs a spanning forest and link counts, never the individual pairs.

Shingles are compared by their 64-bit hashes. The number of tiles needed to find a cluster of near duplicates
is linear in its size; see `tiling`. The optional exact link count needs every tile of a panel, so total work
is quadratic in the near duplicates left after deduplication, although work per task stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import alias_columns, rank_by
from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns
from porchlight.llm.incidence import MAX_BATCH_CELLS, IncidenceMatrix, merge_components
from porchlight.llm.tables import row_key, store, unused_column_name, join_results
from porchlight.llm.tiling import BLOCK_ROWS, Tiling
from porchlight.llm.words import Words

Counts = TypeVar("Counts", np.ndarray, Column)

_ROW_SCHEMA = "key long, n_shingles long, fingerprint binary, shingles binary"
_ROUTED_ROW_SCHEMA = (
    "key long, n_shingles long, copies long, shingles binary, panels array<long>"
)
_FOREST_SCHEMA = "node long, lower long, links long"
_BOUNDS_SCHEMA = "panel long, pivot long, key long, n_shingles long, own_pivot long, ring int, closeness long, demand long"

# A sampled component gets a pivot if it has at least `_FEW_ROWS` rows and 1 / `_ONE_IN` of the sample.
_FEW_ROWS = 3
_ONE_IN = 256


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunk_bytes: int = exchange.CHUNK_BYTES,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets reach the given Jaccard similarity.

    Adds `n_shingles`, `n_links` (the number of other documents linked to this one) and `component_id` (the
    smallest id in its connected component, including its own). ASCII letters are lowercased, and a text
    shorter than a shingle counts as one shingle. A text without words has no links. Rows with the same id
    are treated as one document with the union of their shingles. See the package docs for nulls and other
    columns.

    With `count_links=False`, `n_links` is omitted. The clusters are the same, but large ones are much cheaper.
    """
    clusters = _compute_clusters(
        docs,
        _JaccardProduct(shingle_words, similarity),
        chunk_bytes,
        block_rows,
        count_links,
    )
    return join_results(
        docs, row_key(), clusters if count_links else clusters.drop("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by the text that sorts first."""
    clusters = _compute_clusters(
        docs,
        _JaccardProduct(shingle_words, similarity),
        exchange.CHUNK_BYTES,
        BLOCK_ROWS,
        count_links=False,
    )
    temp_column = unused_column_name(docs)
    root_keys = clusters.filter(col("key") == col("component_id")).select(
        col("key").alias(temp_column)
    )
    root_docs = docs.withColumn(temp_column, row_key()).join(
        root_keys, temp_column, "left_semi"
    )
    return (
        root_docs.withColumn(temp_column, rank_by("text", within=[temp_column]))
        .filter(col(temp_column) == 1)
        .drop(temp_column)
    )


def _compute_clusters(
    docs: DataFrame,
    product: _JaccardProduct,
    chunk_bytes: int,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    rows = store(
        _build_matrix_rows(docs.select("doc_id", "text"), product, chunk_bytes)
    )
    candidates = rows.filter(col("shingles").isNotNull())
    aggregations = alias_columns(
        key=F.min("key"), copies=count("*"), shingles=first("shingles")
    )
    distinct_rows = store(
        candidates.groupBy("fingerprint", "n_shingles").agg(*aggregations)
    )
    routed = store(
        _assign_panels(distinct_rows.drop("fingerprint"), product, chunk_bytes)
    )
    multiply = partial(
        exchange.per_group, by="tile", work=product.multiply, schema=_FOREST_SCHEMA
    )
    compute_bounds = partial(
        exchange.per_group, by="tile", work=product.survey, schema=_BOUNDS_SCHEMA
    )
    tiling = Tiling(routed, multiply, compute_bounds, block_rows)
    links = tiling.all_links() if count_links else tiling.spanning_links()
    num_shared = length("shingles").cast("long") / 8
    copies_are_linked = product.is_link(num_shared, 2 * col("n_shingles") - num_shared)
    n_links = when(copies_are_linked, col("copies") - 1).otherwise(0) + coalesce(
        "links", lit(0)
    )
    # Documents with one fingerprint may be too dissimilar to link directly, but any neighbour connects them.
    assignments = distinct_rows.join(links, "key", "left").select(
        "fingerprint",
        *alias_columns(
            component_id=when(n_links > 0, coalesce("root", "key")), n_links=n_links
        ),
    )
    # Both sides are materialized so that Spark can split the skewed partition of a large duplicate group.
    return rows.join(store(assignments), "fingerprint", "left").select(
        "key",
        "n_shingles",
        *alias_columns(
            component_id=coalesce("component_id", "key"),
            n_links=coalesce("n_links", lit(0)),
        ),
    )


def _build_matrix_rows(
    docs: DataFrame, product: _JaccardProduct, chunk_bytes: int
) -> DataFrame:
    """Return each id's shingle count, its shared shingles (if enough for a link) and a fingerprint of both."""
    chunks = exchange.Chunks.of(docs, chunk_bytes, whole_ids=True)
    shards = chunks.count
    message_schema = exchange.message_schema("keys")
    shingle_keys = chunks.send(
        lambda chunk_id, rows: product.announce_shingles(chunk_id, rows, shards),
        message_schema,
    )
    shared_keys = exchange.per_group(
        shingle_keys, "to", _find_shared_columns, message_schema
    )
    return chunks.receive(
        shared_keys,
        lambda _, rows, mail: product.prune_rows(rows, mail, shards),
        _ROW_SCHEMA,
    )


def _assign_panels(
    rows: DataFrame, product: _JaccardProduct, chunk_bytes: int
) -> DataFrame:
    """Recount column frequencies after deduplication, and assign panels to every row that can still link."""
    shards = exchange.chunk_count(
        rows.select(col("shingles").alias("text")), chunk_bytes
    )
    rows = rows.withColumn("chunk", pmod(xxhash64("key"), lit(shards)).cast("int"))
    message_schema = exchange.message_schema("keys", "counts", "least")
    partial_counts = exchange.per_group(
        rows,
        "chunk",
        lambda chunk_id, chunk_rows: _count_columns(chunk_id, chunk_rows, shards),
        message_schema,
    )
    totals = exchange.per_group(
        partial_counts, "to", _merge_column_counts, message_schema
    )
    return exchange.per_group_pair(
        rows,
        "chunk",
        totals,
        "to",
        lambda _, chunk_rows, mail: product.route_rows(chunk_rows, mail, shards),
        _ROUTED_ROW_SCHEMA,
    )


@dataclass(frozen=True)
class _JaccardProduct:
    shingle_words: int
    similarity: float

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ConfigurationError(
                "shingles need a word, and the similarity must be above 0 and at most 1"
            )

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return np.maximum(
            -(-sizes * self.threshold.numerator // self.threshold.denominator), 1
        )

    def is_link(self, overlap: Counts, union: Counts) -> Counts:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def announce_shingles(self, chunk_id: int, rows: pa.Table, shards: int) -> Columns:
        """Emit each shingle key once, or twice if it occurs in multiple documents of the chunk."""
        keys = np.sort(exchange.short_keys(self._shingle_sets(rows)[1].columns, shards))
        first_two = np.ones(len(keys), bool)
        first_two[2:] = keys[2:] != keys[:-2]
        return exchange.pack_short_keys(keys[first_two], chunk_id)

    def prune_rows(self, rows: pa.Table, mail: pa.Table, shards: int) -> Columns:
        ids, shingle_sets = self._shingle_sets(rows)
        entries, _ = arrays.find(
            exchange.short_keys(shingle_sets.columns, shards),
            np.sort(exchange.unpack_short_keys(mail)),
        )
        shared = shingle_sets.with_entries(entries)
        is_pruned = shared.sizes < self.least_overlap(shingle_sets.sizes)
        packed = arrays.null_where(is_pruned, shared.packed())
        # Give each pruned row a unique fingerprint to avoid creating a hot key.
        fingerprints = [
            xxhash.xxh3_128_digest(shingles, size) if shingles else key.tobytes()
            for key, size, shingles in zip(
                ids, shingle_sets.sizes.tolist(), packed.to_pylist()
            )
        ]
        return {
            "key": ids,
            "n_shingles": shingle_sets.sizes,
            "fingerprint": fingerprints,
            "shingles": packed,
        }

    def route_rows(self, rows: pa.Table, mail: pa.Table, shards: int) -> Columns:
        keys = exchange.unpack_short_keys(mail)
        order = np.argsort(keys)
        matrix = IncidenceMatrix.unpacked(rows["shingles"])
        entries, column_codes = arrays.find(
            exchange.short_keys(matrix.columns, shards), keys[order]
        )
        matrix = matrix.with_entries(entries)
        frequency = exchange.unpack(mail, "counts", np.int64)[order][column_codes]
        rarest_first = column_codes[
            np.lexsort((matrix.columns, frequency, matrix.rows))
        ]
        # Pruned columns are the rarest, so they already count towards the prefix length.
        prefix_lengths = np.maximum(
            matrix.sizes - self.least_overlap(rows["n_shingles"].to_numpy()) + 1, 0
        )
        min_ids = exchange.unpack(mail, "least", np.int64)[order]
        panels = IncidenceMatrix(
            min_ids[
                rarest_first[arrays.concat_ranges(matrix.offsets[:-1], prefix_lengths)]
            ],
            arrays.lengths_to_offsets(prefix_lengths),
        )
        panels = panels.without_repeats()
        routed = rows.select(["key", "n_shingles", "copies"]).append_column(
            "shingles", matrix.packed()
        )
        routed = routed.append_column(
            "panels", pa.ListArray.from_arrays(panels.offsets, panels.columns)
        )
        return dict(zip(routed.column_names, routed.filter(prefix_lengths > 0).columns))

    def multiply(self, tile: dict[str, int], rows: pa.Table) -> Columns:
        """Return each linked row's component root and number of linked documents within the tile."""
        rows = rows.sort_by("key")
        ids, sizes, copies, block = (
            rows[name].to_numpy() for name in ("key", "n_shingles", "copies", "block")
        )
        left_block = np.flatnonzero(block == tile["low"])
        right = np.flatnonzero(block == tile["high"])
        left_batches = np.array_split(
            left_block, len(left_block) * len(right) // MAX_BATCH_CELLS + 1
        )
        # To avoid double counting, a pair that shares several panels is counted only in the lowest-numbered one.
        panels = IncidenceMatrix.of_lists(rows["panels"])
        earlier_panel_overlaps = panels.with_entries(
            np.flatnonzero(panels.columns < tile["panel"])
        ).overlaps(left_batches, right)
        overlaps = IncidenceMatrix.unpacked(rows["shingles"]).overlaps(
            left_batches, right
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, overlap, earlier_panel_overlap in zip(
            left_batches, overlaps, earlier_panel_overlaps
        ):
            is_linked = self.is_link(
                overlap, sizes[left, None] + sizes[right] - overlap
            ) & (earlier_panel_overlap == 0)
            if tile["low"] == tile["high"]:
                is_linked &= left[:, None] < right
            link_counts[left] += is_linked @ copies[right]
            link_counts[right] += copies[left] @ is_linked
            src, dst = np.nonzero(is_linked & (roots[left, None] != roots[right]))
            roots = merge_components(roots, left[src], right[dst])
        return {
            "node": ids[link_counts > 0],
            "lower": ids[roots[link_counts > 0]],
            "links": link_counts[link_counts > 0],
        }

    def survey(self, tile: dict[str, int], rows: pa.Table) -> Columns:
        """Compute the pivot-based bounds used to prune candidate pairs.

        Rows x and y link if (1 + t) * |x & y| >= t * (|x| + |y|), and for any pivot p, |x & y| <= |x & p| + |y - p|.
        `closeness` holds the terms in x and `demand` the terms in y, both scaled by the denominator of t.
        """
        rows = rows.sort_by("key")
        ids, sizes, block = (
            rows[name].to_numpy() for name in ("key", "n_shingles", "block")
        )
        sample = np.flatnonzero(block == tile["low"])
        targets = np.flatnonzero(block == tile["high"])
        matrix = IncidenceMatrix.unpacked(rows["shingles"])
        size_weight = self.threshold.numerator
        assigned_pivot = self._pivots(matrix, sizes, sample, targets)
        pivots = np.flatnonzero(assigned_pivot == np.arange(len(ids)))
        overlap = next(matrix.overlaps([pivots], targets))
        overlap_weight = size_weight + self.threshold.denominator
        min_closeness = size_weight * sizes[targets] - overlap_weight * (
            matrix.sizes[targets] - overlap
        )
        distance = (
            np.maximum(size_weight * sizes[pivots, None] - min_closeness, 0)
            // overlap_weight
        )
        row_indices = np.tile(targets, len(pivots))
        return {
            "panel": np.full(len(row_indices), tile["panel"]),
            "pivot": np.repeat(ids[pivots], len(targets)),
            "key": ids[row_indices],
            "n_shingles": sizes[row_indices],
            "own_pivot": pa.array(
                ids.take(assigned_pivot[row_indices], mode="clip"),
                mask=assigned_pivot[row_indices] == len(ids),
            ),
            "ring": np.frexp(distance)[1].ravel(),
            "closeness": (
                overlap_weight * overlap - size_weight * sizes[targets]
            ).ravel(),
            "demand": min_closeness.ravel(),
        }

    def _pivots(
        self,
        matrix: IncidenceMatrix,
        sizes: np.ndarray,
        sample: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Assign each row the smallest pivot whose sampled component it links to, or the row count if none."""

        def iter_link_masks(
            rows: np.ndarray, right: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            left_batches = np.array_split(
                rows, len(rows) * len(right) // MAX_BATCH_CELLS + 1
            )
            for left, overlap in zip(
                left_batches, matrix.overlaps(left_batches, right)
            ):
                yield left, self.is_link(
                    overlap, sizes[left, None] + sizes[right] - overlap
                )

        no_pivot = len(sizes)
        roots = np.arange(len(sizes))
        for left, is_linked in iter_link_masks(sample, sample):
            src, dst = np.nonzero(is_linked & (roots[left, None] != roots[sample]))
            roots = merge_components(roots, left[src], sample[dst])
        pivot = np.where(
            np.bincount(roots)[roots] >= max(len(sample) // _ONE_IN, _FEW_ROWS),
            roots,
            no_pivot,
        )
        assigned_rows = np.flatnonzero(pivot < no_pivot)
        for left, is_linked in iter_link_masks(
            np.setdiff1d(targets, sample), assigned_rows
        ):
            pivot[left] = np.where(is_linked, pivot[assigned_rows], no_pivot).min(
                axis=1, initial=no_pivot
            )
        return pivot

    def _shingle_sets(self, rows: pa.Table) -> tuple[np.ndarray, IncidenceMatrix]:
        rows = rows.select(["key", "text"]).sort_by("key")
        words = Words.of(rows["text"], lower=True)
        shingles = arrays.window_hashes(words.hashes, range(self.shingle_words))
        is_valid = words.fits(self.shingle_words)
        for text_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            start, end = words.offsets[text_index : text_index + 2]
            shingles[start], is_valid[start] = (
                xxhash.xxh3_64_intdigest(words.hashes[start:end]),
                True,
            )
        ids = rows["key"].to_numpy()
        is_new_id = arrays.is_run_start(ids)
        shingles_by_id = IncidenceMatrix(
            shingles, words.offsets[np.append(is_new_id, True)]
        )
        return (
            ids[is_new_id],
            shingles_by_id.with_entries(np.flatnonzero(is_valid)).without_repeats(),
        )


def _find_shared_columns(shard: int, mail: pa.Table) -> Columns:
    keys = exchange.unpack(mail, "keys", np.uint32)
    senders = exchange.unpack_senders(mail, "keys", np.uint32)
    shared, _ = arrays.find(keys, arrays.find_duplicates(keys))
    return exchange.pack_messages(senders[shared], shard, keys=keys[shared])


def _count_columns(chunk_id: int, rows: pa.Table, shards: int) -> Columns:
    matrix = IncidenceMatrix.unpacked(rows["shingles"])
    keys = exchange.short_keys(matrix.columns, shards)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(arrays.is_run_start(keys[order]))
    min_ids = np.minimum.reduceat(
        rows["key"].to_numpy()[matrix.rows[order]], run_starts
    )
    counts = np.diff(run_starts, append=len(keys))
    return exchange.pack_short_keys(
        keys[order[run_starts]], chunk_id, counts=counts, least=min_ids
    )


def _merge_column_counts(shard: int, mail: pa.Table) -> Columns:
    """Reply with the row count and smallest row id of each column that occurs in multiple rows."""
    keys = exchange.unpack(mail, "keys", np.uint32)
    chunk_min_ids = exchange.unpack(mail, "least", np.int64)
    column_codes, _ = arrays.factorize(keys)
    counts = np.bincount(
        column_codes, exchange.unpack(mail, "counts", np.int64)
    ).astype(np.int64)
    min_ids = arrays.group_minima(column_codes, chunk_min_ids)
    shared = np.flatnonzero(counts[column_codes] > 1)
    destinations = exchange.unpack_senders(mail, "keys", np.uint32)[shared]
    return exchange.pack_messages(
        destinations,
        shard,
        keys=keys[shared],
        counts=counts[column_codes[shared]],
        least=min_ids[column_codes[shared]],
    )
