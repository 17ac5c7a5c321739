"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Mining runs two exact searches. The first finds each anchor's positives. Each positive defines a score range,
and the second finds the top rows with a different label in that range. See `vector_blocks` for the data they read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    floor,
    forall,
    lit,
    struct,
    transform,
    xxhash64,
)

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import holds, alias_columns
from porchlight.llm.tables import store
from porchlight.llm.vector_blocks import BlockLayout, VectorBlocks
from porchlight.llm.zone_search import HIGHEST


@dataclass(frozen=True)
class MiningRule:
    """Mining settings: `positives` same-label rows per anchor, and `negatives` other-label rows per positive.

    A negative must score between `least_percent` and `most_percent` of its positive's score. Scores are exact
    inner products of quantized vectors, whose components are multiplied by `scale` and rounded down.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or self.least_percent > self.most_percent
        ):
            raise ConfigurationError(
                "counts and the scale must be positive, and the percentages in order"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Mine triplets from a table of `vec_id`, `label` and `embedding`, for rows where `is_anchor` is true.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
    Candidates are ranked by descending score, with ties broken by the smaller id. If there are fewer than
    requested, all are returned, so a positive without negatives, or an empty input, produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Duplicate ids
    are deduplicated by keeping the smallest (label, vector). Shorter vectors are zero-padded. Other columns
    are ignored.
    """
    blocks = VectorBlocks.build(
        store(_prepare_candidates(embeddings, is_anchor, rule.scale)), layout
    )
    anchors = blocks.anchors(neighbours=rule.positives)
    positive_ranges = array(_score_range(lit(0), col("floor"), lit(HIGHEST)))
    positives = blocks.search(
        anchors.withColumn("windows", positive_ranges),
        same_label=True,
        limit=rule.positives,
    )
    positives = store(
        positives.select(
            "anchor", *alias_columns(tag=col("id"), positive_score=col("score"))
        )
    )

    one_percent = col("positive_score").cast("decimal(19)") / 100
    negative_range = _score_range(
        col("tag"),
        ceil(one_percent * rule.least_percent),
        floor(one_percent * rule.most_percent),
    )
    positives_by_anchor = positives.filter(
        negative_range["floor"] <= negative_range["ceiling"]
    ).groupBy(col("anchor").alias("id"))
    anchors_with_ranges = store(
        anchors.join(
            positives_by_anchor.agg(collect_list(negative_range).alias("windows")), "id"
        )
    )
    return (
        blocks.search(anchors_with_ranges, same_label=False, limit=rule.negatives)
        .join(positives, ["anchor", "tag"])
        .select("anchor", "tag", "rank", "id", "positive_score", "score")
        .toDF(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _prepare_candidates(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    rows = embeddings.select(
        "label",
        *alias_columns(
            id=col("vec_id").cast("long"),
            components=components,
            is_anchor=holds(is_anchor),
        ),
    )
    valid_rows = rows.dropna(subset=["id", "label"]).filter(
        forall("components", lambda x: F.abs(x) < float("inf"))
    )
    quantized_row = struct(
        "label", transform("components", lambda x: floor(x * scale)).alias("vector")
    )
    deduplicated = valid_rows.groupBy("id").agg(
        *alias_columns(row=F.min(quantized_row), is_anchor=bool_or("is_anchor"))
    )
    return deduplicated.select(
        "id", xxhash64("row.label").alias("label"), "row.vector", "is_anchor"
    )


def _score_range(tag: Column, min_score: Column, max_score: Column) -> Column:
    return struct(
        *alias_columns(
            tag=tag.cast("long"),
            floor=min_score.cast("long"),
            ceiling=max_score.cast("long"),
        )
    )
