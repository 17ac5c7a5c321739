"""Detect benchmark contamination in training text, using spaced seeds to tolerate word substitutions.

Both sides are hashed with every mask at every word position (`seeds`) and joined on the hash (`seed_join`). The
windows around each hit are then verified (`window_index`), so no overlap is missed or reported unverified.

The benchmark's distinct windows stay on the executors in blocks of bounded size. The corpus is scanned once, and
only excerpts around candidate matches are shuffled. Each span is reported once, however many items contain it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from porchlight.functions.columns import alias_columns
from porchlight.llm import exchange
from porchlight.llm.seed_join import excerpts_by_block
from porchlight.llm.seeds import OverlapRule
from porchlight.llm.tables import row_key, store, unused_column_name, join_results
from porchlight.llm.window_index import (
    MATCH_SPAN_SCHEMA,
    WindowMatcher,
    distinct_windows,
)
from porchlight.sizing import materialize_lookup

BLOCK_WINDOWS = 2**18

# The target excerpt size per verification task scales with the block's window capacity, subject to a minimum.
_EXCERPT_BYTES_PER_WINDOW = 4
_MIN_TASK_BYTES = 2**14


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return one row per maximal document span covered by benchmark windows.

    `benchmark` must have `item_id` and `text` columns. The result has `doc_id` and the zero-based, half-open range
    [`start_word`, `end_word`). It also describes the span's best-matching window: the widest, with ties broken by
    fewest `substitutions` and then fewest items. `n_items` counts the items containing that window, and `item_id`
    is the smallest of their ids. Duplicate rows on either side count once.
    """
    windows = store(distinct_windows(benchmark, rule))
    width_counts = dict(windows.groupBy(expr("length(words) DIV 8")).count().collect())
    n_blocks = max(math.ceil(sum(width_counts.values()) / block_windows), 1)
    windows = windows.withColumn("block", pmod("home", lit(n_blocks)).cast("int")).drop(
        "home"
    )
    excerpts = excerpts_by_block(docs, windows, width_counts, n_blocks, rule)
    task_bytes = max(block_windows * _EXCERPT_BYTES_PER_WINDOW, _MIN_TASK_BYTES)
    return _merged(_verify_candidates(excerpts, windows, rule, task_bytes))


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add `contaminated`, `n_overlaps`, and the `overlap_words` and `item_id` of the longest overlap.

    Ties on length are broken by the smallest item id. Rows with the same id are treated as one document and get
    the same result. An empty benchmark flags no rows. See the package docs for null handling and other columns.
    """
    length = col("end_word") - col("start_word")
    longest_overlap_item = min_by("item_id", struct(-length, "item_id"))
    summary = (
        find_overlaps(docs, benchmark, rule, block_windows)
        .groupBy(col("doc_id").alias("key"))
        .agg(
            *alias_columns(
                n_overlaps=count("*"),
                overlap_words=F.max(length),
                item_id=longest_overlap_item,
            )
        )
    )
    joined = join_results(docs, row_key(), materialize_lookup(summary))
    counts = {name: coalesce(name, lit(0)) for name in ("n_overlaps", "overlap_words")}
    return joined.withColumns({**counts, "contaminated": col("n_overlaps").isNotNull()})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag, leaving the rest unchanged."""
    join_key = unused_column_name(docs)
    contaminated_ids = (
        find_overlaps(docs, benchmark, rule)
        .select(col("doc_id").alias(join_key))
        .distinct()
    )
    return docs.join(
        materialize_lookup(contaminated_ids), row_key() == col(join_key), "left_anti"
    )


def _verify_candidates(
    excerpts: DataFrame, windows: DataFrame, rule: OverlapRule, task_bytes: int
) -> DataFrame:
    """Verify candidate excerpts against the benchmark windows in their block.

    Each block is salted and replicated once per `task_bytes` of excerpts to avoid skew from frequently quoted items.
    """
    copies = materialize_lookup(
        excerpts.groupBy("block").agg(
            ceil(F.sum(F.length("text") + 32) / task_bytes).alias("copies")
        )
    )
    windows = windows.join(copies, "block").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    excerpts = excerpts.join(copies, "block").withColumn(
        "copy", pmod(xxhash64(*excerpts.columns), "copies")
    )
    salted_key = col("copy") * 2**32 + col("block")
    windows, excerpts = (
        df.withColumn("desk", salted_key).drop("block", "copy", "copies")
        for df in (windows, excerpts)
    )
    matcher = WindowMatcher(rule)
    return exchange.per_group_pair(
        windows,
        "desk",
        excerpts,
        "desk",
        lambda _, *groups: matcher.stretches(*groups),
        MATCH_SPAN_SCHEMA,
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans that different blocks matched in the same text."""
    window_spec = Window.partitionBy("key", "row").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = struct(
        -col("width"), "substitutions", "n_items", col("item_id").isNull(), "item_id"
    )
    return (
        spans.withColumn("after_gap", col("start_word") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(window_spec))
        .groupBy(col("key").alias("doc_id"), "row", "stretch")
        .agg(
            *alias_columns(
                start_word=F.min("start_word"),
                end_word=F.max("end_word"),
                best=F.min(sort_key),
            )
        )
        .select(
            "doc_id",
            "best.item_id",
            "start_word",
            "end_word",
            "best.substitutions",
            "best.n_items",
        )
    )
