"""Vectors stored as Parquet blocks in Hilbert curve order, with exact search using zone map pruning.

Each table row is a block of nearby vectors and its zone map; see `zone_search`. A search first checks its
anchors against the zone map columns only. It then reads the files containing blocks that a score window needs,
and sends each block only to the anchor batches that need it. Anchors are also batched in curve order, so
anchors in the same batch need mostly the same blocks.

Each task processes one anchor batch and one block group (a *shelf*), both of bounded size. No vectors are
broadcast, and duplicate vectors are distributed across blocks by id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    spark_partition_id,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import alias_columns, rank_by
from porchlight.llm import arrays, exchange
from porchlight.llm.batches import Columns, to_struct_type, map_batches, map_partitions
from porchlight.llm.hilbert import curve_positions
from porchlight.llm.tables import store
from porchlight.llm.zone_search import (
    CONTENT_SCHEMA,
    LOWEST,
    ZONE_MAP_SCHEMA,
    VectorRows,
    VectorSpace,
    WindowSearch,
)
from porchlight.operators.keyed import with_prefix_sums
from porchlight.sizing import materialize_lookup_with_metrics

# Approximate total bits of the Hilbert curve grid across all dimensions.
_CURVE_BITS = 256
_MIN_BLOCK_GROUP_ROWS = 4096
_POSITIONED_SCHEMA = (
    "position binary, id long, label long, is_anchor boolean, vector binary"
)
_BLOCK_SCHEMA = (
    f"part int, block int, {ZONE_MAP_SCHEMA}, {CONTENT_SCHEMA}, anchors array<int>"
)
_ANCHOR_SCHEMA = "part int, block int, id long, label long, vector binary, floor long"


@dataclass(frozen=True)
class BlockLayout:
    """Size settings: rows per block, and vector components per anchor batch and per block group."""

    block_rows: int = 512
    batch_values: int = 2**21
    shelf_values: int = 2**23


@dataclass(frozen=True)
class VectorBlocks:
    """Materialized `blocks`, keyed by `part` (the file's curve partition) and `block` (the index within it)."""

    blocks: DataFrame
    space: VectorSpace
    shelves: int
    batch_anchors: int

    @classmethod
    def build(cls, df: DataFrame, layout: BlockLayout = BlockLayout()) -> VectorBlocks:
        """Build blocks from rows with a unique `id`, a `label`, `is_anchor` and an integer `vector`.

        Shorter vectors are padded with trailing zeros.
        """
        space = _compute_vector_space(df)
        row_count = df.count()
        # An id, a label and a few windows take about as much space as 32 components.
        values_per_row = len(space.lows) + 32
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            math.ceil(row_count * values_per_row / layout.shelf_values),
            min(cores, row_count // _MIN_BLOCK_GROUP_ROWS),
            1,
        )
        sorted_df = (
            map_batches(
                df,
                lambda batch: _compute_curve_positions(batch, space),
                _POSITIONED_SCHEMA,
            )
            .repartitionByRange(num_groups, "position", "id")
            .sortWithinPartitions("position", "id")
            .withColumn("part", spark_partition_id())
        )
        blocks = map_partitions(
            sorted_df,
            lambda batches: _split_into_blocks(batches, space, layout.block_rows),
            _BLOCK_SCHEMA,
        )
        return cls(
            store(blocks),
            space,
            num_groups,
            max(layout.batch_values // values_per_row, 1),
        )

    def anchors(self, neighbours: int) -> DataFrame:
        """Return the `id`, `label`, `vector`, `floor` and `batch` of every anchor.

        `floor` is a score reached by `neighbours` other rows with the same label, based only on the anchor's block.
        """
        space = self.space
        anchor_blocks = self.blocks.filter(size("anchors") > 0)
        anchors_df = store(
            map_partitions(
                anchor_blocks,
                lambda batches: _extract_anchors(batches, space, neighbours),
                _ANCHOR_SCHEMA,
            )
        )
        numbered = with_prefix_sums(
            anchors_df, [], "part", ["block", "id"], number=lit(1)
        )
        batch = expr(f"number DIV {self.batch_anchors}").cast("int").alias("batch")
        return store(numbered.select("id", "label", "vector", "floor", batch))

    def reads(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return the `part` and `block` pairs that each anchor `batch` must read after zone map pruning."""
        space = self.space
        max_batch_id = anchors.agg(F.max("batch")).first()[0] or 0
        zone_maps = self.blocks.select(
            "part", "block", *to_struct_type(ZONE_MAP_SCHEMA).names
        )
        zone_maps = zone_maps.withColumn(
            "batch", explode(sequence(lit(0), lit(max_batch_id)))
        )

        def prune_blocks(batch: pa.Table, block_group: pa.Table) -> Columns:
            windows_per_block = WindowSearch(batch, space, same_label, limit=1).readers(
                block_group
            )
            candidates = block_group.filter(
                pa.array(
                    [len(windows) > 0 for windows in windows_per_block], pa.bool_()
                )
            )
            return dict(zip(candidates.column_names, candidates.columns))

        return self._per_tile(
            anchors, zone_maps, prune_blocks, "batch int, part int, block int"
        )

    def search(self, anchors: DataFrame, same_label: bool, limit: int) -> DataFrame:
        """Return the `id`, `score` and `rank` of the top rows per `anchor` and window `tag`; see `WindowSearch`."""
        space = self.space
        read_plan, metrics = materialize_lookup_with_metrics(
            self.reads(anchors, same_label), parts=collect_set("part")
        )
        # Each file holds one part, so Spark can skip whole files using their statistics.
        blocks = (
            self.blocks.filter(col("part").isin(metrics["parts"]))
            .drop("anchors")
            .join(read_plan, ["part", "block"])
        )

        def find_top_k(batch: pa.Table, block_group: pa.Table) -> Columns:
            return WindowSearch(batch, space, same_label, limit).scan(
                block_group.sort_by("least_id")
            )

        rank = rank_by(desc("score"), "id", within=["anchor", "tag"])
        local_top_k = self._per_tile(
            anchors, blocks, find_top_k, "anchor long, tag long, score long, id long"
        )
        return local_top_k.withColumn("rank", rank).filter(col("rank") <= limit)

    def _per_tile(
        self,
        anchors: DataFrame,
        blocks: DataFrame,
        work: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        first_tile = col("batch").cast("long") * self.shelves
        tiles = explode(sequence(first_tile, first_tile + self.shelves - 1)).alias(
            "tile"
        )
        anchors = anchors.select(tiles, "id", "label", "vector", "windows")
        # Assign adjacent blocks to different groups to balance the load when a batch needs only a few blocks.
        blocks = blocks.withColumn(
            "tile", first_tile + (col("part") + col("block")) % self.shelves
        )
        return exchange.per_group_pair(
            anchors, "tile", blocks, "tile", lambda _, *tables: work(*tables), schema
        )


def _compute_vector_space(df: DataFrame) -> VectorSpace:
    bounds = alias_columns(
        low=least(F.min("col"), lit(0)), high=greatest(F.max("col"), lit(0))
    )
    dimensions = sorted(
        df.select(posexplode("vector")).groupBy("pos").agg(*bounds).collect()
    ) or [(0, 0, 0)]
    if sum(max(-low, high) ** 2 for _, low, high in dimensions) >= 2**62:
        raise ConfigurationError(
            "the inner products of these vectors exceed 64 bits; choose a smaller scale"
        )
    return VectorSpace(*np.array(dimensions, np.int64).T[1:])


def _compute_curve_positions(batch: pa.RecordBatch, space: VectorSpace) -> Columns:
    dimensions = len(space.lows)
    vectors = np.zeros((len(batch), dimensions), np.int64)
    vectors[
        np.arange(dimensions) < batch["vector"].value_lengths().to_numpy()[:, None]
    ] = batch["vector"].flatten()
    bits = min(max(_CURVE_BITS // dimensions, 1), 16)
    positions = curve_positions(
        (vectors - space.lows << bits) // (space.highs - space.lows + 1), bits
    )
    return {
        **{name: batch[name] for name in ("id", "label", "is_anchor")},
        "position": arrays.binary_array(
            positions, np.arange(len(batch) + 1) * positions.shape[1]
        ),
        "vector": space.packed(vectors),
    }


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], space: VectorSpace, block_rows: int
) -> Iterator[Columns]:
    blocks = (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )
    for block_id, block in enumerate(blocks):
        metadata = {
            "part": block["part"][:1],
            "block": [block_id],
            "anchors": [np.flatnonzero(block["is_anchor"])],
        }
        yield {**metadata, **VectorRows.of(block, space).as_block(space)}


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], space: VectorSpace, neighbours: int
) -> Iterator[Columns]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        rows, anchor_idx = (
            VectorRows.of_block(block, space),
            block["anchors"].flatten().to_numpy(),
        )
        is_candidate = (rows.labels[anchor_idx, None] == rows.labels) & (
            rows.ids[anchor_idx, None] != rows.ids
        )
        scores = np.sort(
            np.where(
                is_candidate,
                (rows.vectors[anchor_idx] @ rows.vectors.T).astype(np.int64),
                LOWEST,
            )
        )
        yield {
            **{
                name: np.repeat(block[name], len(anchor_idx))
                for name in ("part", "block")
            },
            "id": rows.ids[anchor_idx],
            "label": rows.labels[anchor_idx],
            "vector": space.packed(rows.vectors[anchor_idx]),
            "floor": scores[:, max(len(rows.ids) - neighbours, 0)],
        }
