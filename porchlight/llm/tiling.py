"""Partition the panels of the Jaccard join into bounded-size tiles, and select which tiles to multiply.

A panel's rows are hash-partitioned into blocks, and each pair of blocks is a tile. Counting links requires every
tile. Connected components can prune tiles, because rows that are already connected need no comparison:

1. An oversized panel gets a sampling pass (`survey`): every block is multiplied with the first, a random sample.
   The minimum row of each large component in the sample is a *pivot*. Rows linked to a pivot form its group.
2. A row's overlap with a group member is at most its overlap with the pivot, plus the member's shingles that
   are not in the pivot. The row *probes* the group's tiles only if that upper bound allows a link. Members are
   binned into *rings* by distance from the pivot, so a few outliers do not loosen the bound for the whole group.
3. A panel's ungrouped rows get an all-pairs comparison, unless they all already belong to a single group
   in another panel.

No link between two components is missed, and a large group of near-duplicates costs only a few tiles per row,
even if other groups share its panels.

Rows to be compared are assigned to the same bucket (the `desk` column): a panel, or one pivot's ring within it.
In a ring bucket, probe rows (`visiting`) are compared only with members. Other buckets compare all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from porchlight.functions.columns import alias_columns
from porchlight.llm.tables import freeing_shuffles, store
from porchlight.operators.components import component_roots
from porchlight.sizing import materialize_lookup

BLOCK_ROWS = 512

_BLOCK_ENTRIES = 2**17
_FEW_BLOCKS = 6
_BLOCK_GROWTH = 8


@dataclass(frozen=True)
class Tiling:
    """Tiled similarity join over `rows`, which has the columns `key`, `n_shingles` and `panels`.

    Both callbacks receive those rows with `tile` and `block` added. `multiply` returns a spanning forest of each
    tile's links, with columns `node`, `lower` (a smaller node) and `links` (a count). `survey` compares each `key` in
    a tile's high block with each `pivot` in its low block. It returns their `panel`, and the row's `n_shingles`,
    nullable `own_pivot`, `ring`, `closeness` and `demand`. For any pivot, a row can link to another only if its
    `closeness` is at least the other's `demand`.
    """

    rows: DataFrame
    multiply: Callable[[DataFrame], DataFrame]
    survey: Callable[[DataFrame], DataFrame]
    block_rows: int

    def all_links(self) -> DataFrame:
        """Return the `key`, component `root` and number of `links` for each linked row."""
        return self._all_links(self._block_counts(_assign_buckets(self.rows)))

    def spanning_links(self) -> DataFrame:
        """Like `all_links`, but `links` is only guaranteed to be positive, not an exact count."""
        block_counts = self._block_counts(_assign_buckets(self.rows))
        oversized_buckets = block_counts.filter(col("blocks") > 2)
        if oversized_buckets.isEmpty():
            return self._all_links(block_counts)
        bounds = store(
            self.survey(
                _explode_tiles(
                    _assign_buckets(self.rows).join(
                        oversized_buckets, "desk", "left_semi"
                    ),
                    block_counts,
                    survey=True,
                )
            )
        )
        members = bounds.filter("pivot = own_pivot")
        assignments = store(
            self._open_seats(members).union(_assign_ring_buckets(bounds, members))
        )
        tiles = _explode_tiles(assignments, self._block_counts(assignments)).select(
            "key", "tile", "block"
        )
        pivot_edges = members.selectExpr(
            "greatest(key, pivot) AS node", "least(key, pivot) AS lower", "1L AS links"
        )
        forest = store(self.multiply(self.rows.join(tiles.hint("merge"), "key"))).union(
            pivot_edges
        )
        return _aggregate_links_per_row(
            forest.union(members.selectExpr("key", "key", "1L")), _find_roots(forest)
        )

    def _all_links(self, block_counts: DataFrame) -> DataFrame:
        forest = store(
            self.multiply(_explode_tiles(_assign_buckets(self.rows), block_counts))
        )
        return _aggregate_links_per_row(forest, _find_roots(forest))

    def _open_seats(self, members: DataFrame) -> DataFrame:
        """Assign rows to the panels where they are ungrouped, with their minimum `group` from other panels."""
        memberships = members.groupBy("key").agg(
            *alias_columns(pivot=F.min("pivot"), grouped_in=collect_list("panel"))
        )
        rows = self.rows.join(memberships.hint("merge"), "key", "left")
        rows = rows.withColumn(
            "panel", explode(nvl(array_except("panels", "grouped_in"), col("panels")))
        )
        return _select_assignments(rows, _bucket_key(), group=coalesce("pivot", "key"))

    def _block_counts(self, assignments: DataFrame) -> DataFrame:
        """Return `blocks` and `visiting_blocks` per bucket, omitting single-block buckets.

        `blocks` is 0 for a bucket with multiple rows that all belong to one group.
        """

        def count_blocks(condition: Column) -> Column:
            num_rows = count_if(condition)
            num_entries = F.sum(when(condition, col("n_shingles")))
            small_blocks = greatest(
                num_rows / self.block_rows, num_entries / _BLOCK_ENTRIES
            )
            # Each extra block replicates every row, so beyond a few blocks, grow them to full size before adding more.
            required_blocks = greatest(
                least(small_blocks, lit(_FEW_BLOCKS)), small_blocks / _BLOCK_GROWTH
            )
            return ceil(least(required_blocks, num_rows))

        is_connected = (F.min("group") == F.max("group")) & (count("*") > 1)
        num_blocks = when(is_connected, 0).otherwise(count_blocks(~col("visiting")))
        block_counts = assignments.groupBy("desk").agg(
            *alias_columns(
                blocks=num_blocks, visiting_blocks=count_blocks(col("visiting"))
            )
        )
        return materialize_lookup(
            block_counts.filter("blocks != 1 OR visiting_blocks > 0")
        )


def _assign_buckets(rows: DataFrame) -> DataFrame:
    exploded = rows.withColumn("panel", explode("panels"))
    return exploded.withColumns(
        {"desk": _bucket_key(), "group": col("key"), "visiting": lit(False)}
    )


def _assign_ring_buckets(bounds: DataFrame, members: DataFrame) -> DataFrame:
    rings = materialize_lookup(
        members.groupBy("panel", "pivot", "ring").agg(F.min("demand").alias("demand"))
    )
    # Each pair of groups only needs to be probed in one direction.
    non_members = bounds.filter("own_pivot IS NULL OR own_pivot < pivot").drop(
        "ring", "demand"
    )
    probe_rows = non_members.join(rings, ["panel", "pivot"]).filter(
        "closeness >= demand"
    )
    bucket = _bucket_key(col("pivot"), col("ring"))
    group = col("key")
    return _select_assignments(members, bucket, group).union(
        _select_assignments(probe_rows, bucket, group, visiting=True)
    )


def _bucket_key(pivot: Column | None = None, ring: Column | None = None) -> Column:
    return struct(
        "panel",
        *alias_columns(pivot=lit(pivot).cast("long"), ring=lit(ring).cast("int")),
    )


def _select_assignments(
    rows: DataFrame, bucket: Column, group: Column, visiting: bool = False
) -> DataFrame:
    return rows.select(
        "key",
        "n_shingles",
        *alias_columns(desk=bucket, group=group, visiting=lit(visiting)),
    )


def _explode_tiles(
    assignments: DataFrame, block_counts: DataFrame, survey: bool = False
) -> DataFrame:
    """Add `block` to each assignment and explode to one row per `tile`. With `survey`, emit only block 0's tiles."""
    num_blocks = coalesce("blocks", lit(1))
    num_probe_blocks = coalesce("visiting_blocks", lit(0))
    row_hash = xxhash64("key", "desk")
    has_ring = col("desk.ring").isNotNull()
    block = when(
        col("visiting"), num_blocks + pmod(row_hash, num_probe_blocks)
    ).otherwise(pmod(row_hash, num_blocks))
    is_ring_member = has_ring & ~col("visiting")
    first_partner = when(is_ring_member, num_blocks).otherwise(0)
    last_partner = (
        when(is_ring_member, num_blocks + num_probe_blocks).otherwise(num_blocks) - 1
    )
    if survey:
        last_partner = when(col("block") == 0, last_partner).otherwise(0)
    tile = struct(
        "desk.*",
        *alias_columns(
            low=least("block", "partner"), high=greatest("block", "partner")
        ),
    )
    return (
        assignments.join(block_counts, "desk", "left")
        .filter((num_blocks > 0) & (~has_ring | (num_probe_blocks > 0)))
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(first_partner, last_partner)))
        .withColumn("tile", tile)
        .drop("panel", "visiting", "partner", *block_counts.columns)
    )


def _find_roots(forest: DataFrame) -> DataFrame:
    with freeing_shuffles(forest.sparkSession):
        return component_roots(forest.select("node", "lower"))


def _aggregate_links_per_row(forest: DataFrame, roots: DataFrame) -> DataFrame:
    grouped = forest.unionByName(roots, allowMissingColumns=True).groupBy(
        col("node").alias("key")
    )
    return grouped.agg(*alias_columns(root=F.min("lower"), links=F.sum("links")))
