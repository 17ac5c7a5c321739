"""Size checks for choosing between a simple query plan and a scalable one."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from porchlight.functions.columns import column, alias_columns
from porchlight.sources.scratch import materialize

SMALL_INPUT_SETTING = "spark.porchlight.smallInputBytes"
BROADCAST_SETTING = "spark.porchlight.maxBroadcastBytes"

_DEFAULT_BYTES = {SMALL_INPUT_SETTING: 32 * 2**20, BROADCAST_SETTING: 128 * 2**20}

# Spark's default minimum file split size, and the minimum compressed input size that justifies a task.
_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_TASK = 100_000

# Hash partitioning on a few columns distributes rows evenly enough and avoids the sort in a round-robin shuffle.
_REPARTITION_COLUMN_COUNT = 3


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough for a single task.

    Sizes come from Spark's cached file listings, so no job is triggered. A source of
    unknown size is treated as large.
    """
    return source_bytes(df) < _get_byte_limit(df, SMALL_INPUT_SETTING)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough to recompute cheaply."""
    return df if is_small(df) else materialize(df)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the values of the given global aggregates."""
    materialized_df = materialize(df)
    agg_input_df = (
        materialized_df.coalesce(1)
        if source_bytes(materialized_df) < _BYTES_PER_SPLIT
        else materialized_df
    )
    return (
        materialized_df,
        agg_input_df.agg(*alias_columns(**aggregates)).collect()[0].asDict(),
    )


def repartition_for_parallelism(df: DataFrame, *by: str) -> DataFrame:
    """Repartition before expensive per-row work if the input merits more tasks but is too small for Spark to split."""
    input_bytes = source_bytes(df)
    if input_bytes >= _get_byte_limit(df, SMALL_INPUT_SETTING):
        return df
    split_count = max(len(df.inputFiles()), input_bytes // _BYTES_PER_SPLIT, 1)
    task_count = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    if task_count <= 2 * split_count:
        return df
    return df.repartition(
        task_count, *map(column, by or df.columns[:_REPARTITION_COLUMN_COUNT])
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops Spark from coalescing partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hint_join_if_large(df: DataFrame) -> DataFrame:
    """Apply `materialize_lookup` to a single-use table. Small inputs rely on Spark's own broadcast threshold."""
    return df if is_small(df) else materialize_lookup(df)


def materialize_lookup(df: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Materialize and measure the lookup side of a join, adding a broadcast hint only if it is small.

    Larger tables get a sort-merge join hint. Both sides then read directly from a shuffle, which
    adaptive query execution requires to split skewed partitions. `row_bytes` estimates a row's
    uncompressed size and defaults to its length as JSON.
    """
    return materialize_lookup_with_metrics(df, row_bytes)[0]


def materialize_lookup_with_metrics(
    df: DataFrame, row_bytes: Column | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_lookup`, but also compute global aggregates in the same pass."""
    row_bytes = estimate_row_bytes() if row_bytes is None else row_bytes
    materialized_df, metrics = materialize_with_metrics(
        df, _bytes=F.sum(row_bytes), **aggregates
    )
    return apply_join_hint(materialized_df, metrics.pop("_bytes") or 0), metrics


def apply_join_hint(lookup_df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join hint to a materialized lookup table: broadcast if it is small, otherwise sort-merge."""
    return lookup_df.hint(
        "broadcast"
        if size_bytes < _get_byte_limit(lookup_df, BROADCAST_SETTING)
        else "merge"
    )


def estimate_row_bytes() -> Column:
    """Estimate a row's uncompressed size in bytes."""
    return octet_length(to_json(struct("*")))


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files that `df` reads."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def _get_byte_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_BYTES[config_key])))
