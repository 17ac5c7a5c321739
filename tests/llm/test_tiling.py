"""Tests for single-panel tiling, with stubbed links and bounds in place of the matrix product."""

from __future__ import annotations

from pyspark.sql.functions import lit

from porchlight.llm.tiling import Tiling
from tests.support import collect_sorted_rows

GROUP_SIZE = 1200


def spanning_roots(spark, num_rows, link_condition, own_pivot):
    """Return a key-to-root mapping for linked rows and the total row count across all tiles."""
    df = spark.range(num_rows).selectExpr(
        "id as key", "1 as n_shingles", "array(0L) as panels"
    )
    tile_row_counts = []

    def compute_links(tiles):
        tile_row_counts.append(tiles.count())
        pairs = tiles.selectExpr("tile", "key as node").join(
            tiles.selectExpr("tile", "key as lower"), "tile"
        )
        return pairs.filter(f"lower < node and ({link_condition})").select(
            "node", "lower", lit(1).alias("links")
        )

    def compute_bounds(tiles):
        tile_row_counts.append(tiles.count())
        return (
            tiles.filter("block = tile.high")
            .selectExpr("*", "explode(array(0L, 1L)) pivot")
            .selectExpr(
                *("tile.panel", "pivot", "key", "n_shingles", f"{own_pivot} own_pivot"),
                *("0 ring", f"int(isnull({own_pivot})) closeness", "1 demand"),
            )
        )

    return dict(
        collect_sorted_rows(
            Tiling(df, compute_links, compute_bounds, block_rows=3).spanning_links(),
            "key",
            "root",
        )
    ), sum(tile_row_counts)


def test_large_groups_use_few_tiles_per_row_and_preserve_outlier_links(spark):
    outlier_links = {
        GROUP_SIZE: 17,
        GROUP_SIZE + 1: 804,
        GROUP_SIZE + 2: GROUP_SIZE + 1,
        GROUP_SIZE + 4: GROUP_SIZE + 3,
    }
    link_conditions = [
        f"node < {GROUP_SIZE} and node % 2 = lower % 2",
        *(f"node = {a} and lower = {b}" for a, b in outlier_links.items()),
    ]
    roots, total_tile_rows = spanning_roots(
        spark,
        GROUP_SIZE + 6,
        " or ".join(link_conditions),
        own_pivot=f"if(key < {GROUP_SIZE}, key % 2, null)",
    )
    expected = {key: key % 2 for key in range(GROUP_SIZE)} | {
        GROUP_SIZE: 1,
        GROUP_SIZE + 1: 0,
        GROUP_SIZE + 2: 0,
        GROUP_SIZE + 4: GROUP_SIZE + 3,
    }
    assert roots == expected
    # The full matrix product would replicate each row across 50 tiles.
    assert total_tile_rows < 6 * GROUP_SIZE
