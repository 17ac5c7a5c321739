from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, cos, expr, floor, lit, sin

from porchlight.errors import ConfigurationError
from porchlight.llm.hard_negatives import MiningRule, mine_hard_negatives
from porchlight.llm.hilbert import curve_positions
from porchlight.llm.vector_blocks import BlockLayout, VectorBlocks
from tests.llm import brute_force
from tests.llm.corpora import create_df
from tests.support import collect_sorted_rows

SMALL_TILES = BlockLayout(block_rows=16, batch_values=1000, shelf_values=8000)


def create_embeddings_df(spark, rows):
    return create_df(spark, rows, "vec_id long, label int, embedding array<double>")


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    positions = list(map(bytes, curve_positions(cells, bits)))
    path = cells[sorted(range(len(cells)), key=positions.__getitem__)]
    assert (
        len(set(positions)) == len(cells)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(3, 0.02), (12, 1e6)],
    ids=["many ties", "beyond doubles"],
)
def test_triples_match_brute_force(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.uniform(-spread, spread, (900, dimensions))
    vectors[rng.random(900) < 1 / 3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            rng.integers(4, size=900).tolist(),
            vectors.tolist(),
        )
    )
    mined = mine_hard_negatives(
        create_embeddings_df(spark, rows), col("vec_id") % 10 == 0, layout=SMALL_TILES
    )
    expected = brute_force.hard_negatives(rows, every=10)
    assert len(expected) > 1000 and collect_sorted_rows(mined) == expected


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid = [
        (0, 1, [1.0, 0.0]),
        (1, 1, [0.5, 0.5]),
        (2, 2, [0.5]),
        (3, 2, [0.41, 9.0]),
        (4, 2, [0.39, 0.0]),
    ]
    valid += [
        (10, 3, []),
        (11, 3, [-1.0, 0.0]),
        (20, 4, [1.0, 1.0]),
        (30, 5, [1.0, 0.0]),
        (31, 5, [-1.0, 0.0]),
    ]
    dirty = [
        (None, 2, [0.5, 0.0]),
        (5, None, [0.5, 0.0]),
        (6, 2, None),
        (2, 2, [0.5]),
        (2, 7, [0.45, 0.0]),
    ]
    dirty += [
        (7 + i, 2, [0.5, invalid_value])
        for i, invalid_value in enumerate([None, math.nan, -math.inf])
    ]
    conflicting_cols = {
        name: lit("mine")
        for name in ("id", "vector", "components", "is_anchor", "rank", "row")
    }
    mined = collect_sorted_rows(
        mine_hard_negatives(
            create_embeddings_df(spark, valid + dirty).withColumns(conflicting_cols),
            col("vec_id") % 10 == 0,
        )
    )
    assert mined[:2] == [(0, 1, 1, 2, 32768, 32768), (0, 1, 2, 3, 32768, 26624)]
    assert mined == brute_force.hard_negatives(valid, every=10)


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])]], ids=["no rows", "no anchors"])
def test_returns_no_triples_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            create_embeddings_df(spark, rows), col("vec_id") == 0
        ).collect()
        == []
    )


def test_zone_maps_prune_most_blocks_of_clustered_vectors(spark):
    angle = col("id") * (2 * math.pi / 8000)
    vector = array(floor(cos(angle) * 10_000), floor(sin(angle) * 10_000))
    ring = spark.range(8000).withColumns(
        {"label": lit(0), "vector": vector, "is_anchor": col("id") % 20 == 0}
    )
    index = VectorBlocks.build(ring, BlockLayout(block_rows=50, batch_values=34 * 20))
    window = expr("array(struct(0L AS tag, floor, 1000000000L AS ceiling))")
    reads = index.reads(
        index.anchors(neighbours=5).withColumn("windows", window), same_label=True
    )
    assert reads.select("batch").distinct().count() == 20
    assert reads.count() < 0.15 * 20 * index.blocks.count()


def test_rejects_invalid_configuration(spark):
    with pytest.raises(ConfigurationError):
        MiningRule(least_percent=101)
    with pytest.raises(ConfigurationError, match="64 bits"):
        mine_hard_negatives(create_embeddings_df(spark, [(0, 1, [1e9])]), lit(True))
