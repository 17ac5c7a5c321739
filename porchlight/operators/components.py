"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size, not with its diameter; the edge count never grows; and
no step needs a node's whole neighbourhood in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from porchlight.functions.columns import alias_columns
from porchlight.operators.keyed import with_key_aggregate
from porchlight.sources.scratch import materialize


def group_by_shared_tags(
    member_tags: DataFrame, member_col: str, tag_col: str
) -> DataFrame:
    """Group members that are transitively connected by shared tags. Null tags create no edges.

    The result has one row per member, with `group_id`, the minimum member of its group, and `group_size`.
    Members link only to the minimum member of each tag, so a common tag produces a star rather than a clique.
    """
    member_tags = materialize(
        member_tags.select(col(member_col).alias("node"), tag_col).distinct()
    )
    stars = _with_min_per_key(
        member_tags.filter(col(tag_col).isNotNull()), key=tag_col, of="node"
    )
    roots = component_roots(stars.select("node", col("least").alias("lower")))
    self_loops = member_tags.select("node", col("node").alias("lower"))
    groups = (
        self_loops.union(roots).groupBy("node").agg(F.min("lower").alias("group_id"))
    )
    groups_with_size = with_key_aggregate(
        groups, "group_id", "group_size", F.sum, lit(1), spread_by="node"
    )
    return groups_with_size.withColumnRenamed("node", member_col)


def component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a `node` to a `lower` one until each points to the minimum node of its component."""
    edges = edges.filter(col("node") != col("lower")).distinct()
    while not _is_star_forest(edges := materialize(edges)):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a lower one has no other edge.

    The check costs one shuffle, whereas an iteration costs many.
    """
    by_endpoint = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (end, points)"
    ).groupBy("end")
    return (
        by_endpoint.agg(*alias_columns(links=count("*"), points=bool_or("points")))
        .filter("points AND links > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = array(
        struct(*alias_columns(centre=col("node"), neighbour=col("lower"))),
        struct(*alias_columns(centre=col("lower"), neighbour=col("node"))),
    )
    neighbours = _with_min_per_key(
        edges.select(inline(symmetric_edges)), key="centre", of="neighbour"
    )
    larger_neighbours = neighbours.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        *alias_columns(node=col("neighbour"), lower=least("centre", "least"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    return (
        _with_min_per_key(edges, key="node", of="lower")
        .select(*alias_columns(node=source_node, lower=col("least")))
        .distinct()
    )


def _with_min_per_key(df: DataFrame, key: str, of: str) -> DataFrame:
    return with_key_aggregate(df, key, "least", F.min, col(of), spread_by=of)
