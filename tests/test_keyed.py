"""Tests for per-key operations and connected components against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from porchlight.operators.components import group_by_shared_tags
from porchlight.operators.frames import constant_table
from porchlight.operators.keyed import (
    max_per_key,
    pair_consecutive_rows,
    with_key_aggregate,
)
from tests.support import collect_sorted_rows


def test_max_per_key_preserves_nulls_in_selected_row(spark):
    rows = [(1, 5, None), (1, 4, "z"), (1, None, "z"), (2, None, None)]
    df = constant_table(spark, rows, "key int, rank int, note string")
    assert collect_sorted_rows(max_per_key(df, ["key"], ["rank", "note"])) == [
        (1, 5, None),
        (2, None, None),
    ]


def test_adds_key_aggregate_without_dropping_or_duplicating_rows(spark):
    rows = [(0 if i % 3 else i, i % 50) for i in range(300)]
    key_counts = Counter(key for key, _ in rows)
    df = constant_table(spark, rows, "key int, value int")
    actual_df = with_key_aggregate(df, "key", "size", F.sum, lit(1), spread_by="value")
    assert collect_sorted_rows(actual_df) == sorted(
        (key, value, key_counts[key]) for key, value in rows
    )


def test_pairs_consecutive_rows_across_blocks(spark):
    rng = random.Random(3)
    positions_by_key = {
        "hot": rng.sample(range(1000), 400),
        "sparse": [5, 700],
        "alone": [1],
    }
    df = constant_table(
        spark,
        [
            (key, pos)
            for key, positions in positions_by_key.items()
            for pos in positions
        ],
        "key string, at int",
    )
    pairs_df = pair_consecutive_rows(
        df, "key", ["at"], blocks=[floor(col("at") / 100), floor(col("at") / 5)]
    )
    expected = sorted(
        (key, *pair)
        for key, positions in positions_by_key.items()
        for pair in pairwise(sorted(positions))
    )
    assert collect_sorted_rows(pairs_df, "key", "earlier.at", "later.at") == expected


def test_connected_components_include_all_transitive_links(spark):
    nodes = random.Random(5).sample(range(-500, 500), 330)
    chain = nodes[:200]
    clique = nodes[200:300]
    cycle = nodes[300:320]
    isolated_nodes = nodes[320:]
    tags = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    tags += [(node, "tower") for node in clique * 2]
    tags += [
        (node, f"ring {(i + offset) % 20}")
        for i, node in enumerate(cycle)
        for offset in (0, 1)
    ]
    tags += [(node, None) for node in [*isolated_nodes, chain[0]]]

    actual_df = group_by_shared_tags(
        constant_table(spark, tags, "member bigint, tag string"), "member", "tag"
    )
    components = [chain, clique, cycle, *([node] for node in isolated_nodes)]
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
