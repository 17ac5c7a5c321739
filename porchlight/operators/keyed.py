"""Per-key operations that stay parallel under data skew.

Each replaces a window partitioned by the key, which would send all rows of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from porchlight.functions.columns import column, alias_columns
from porchlight.operators.frames import union_by_name
from porchlight.sizing import shuffle_partitions
from porchlight.sources.scratch import materialize

# Number of salt buckets used to split a hot key.
_NUM_SALTS = 4096
_COPIES_PER_TASK = 100_000


def max_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the lexicographic maximum of the `order` columns per key (nulls lowest), plus any `extra_aggs`."""
    max_row = F.max(struct(*order)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(max_row, *alias_columns(**extra_aggs))
        .select(*keys, "_winner.*", *extra_aggs)
    )


def with_key_aggregate(
    df: DataFrame,
    key: str,
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    spread_by: str,
) -> DataFrame:
    """Add a per-key aggregate to every row. Rows with a null key are dropped.

    Partial aggregation runs before the shuffle. The join back is salted on `spread_by`, a column that
    varies within a hot key. Each aggregate is replicated only for the salts its key actually has, so
    small keys do not fan out to every bucket.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    agg_df = salted_df.groupBy(key).agg(
        agg_func(value).alias(name), collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        agg_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).select(*df.columns, name)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each amount per non-null key, ordered by `block` and then `order`.

    One window sums within each block, and another sums across a key's block totals. `df` is read twice.
    """

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window) - amount

    block_totals_df = df.groupBy(*keys, block).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    block_offsets = struct(
        *(sum_preceding(col(name), keys, block).alias(name) for name in amounts)
    )
    offsets_df = block_totals_df.select(*keys, block, block_offsets.alias("_start"))
    prefix_sums = {
        name: col("_start")[name] + sum_preceding(amount, [*keys, block], *order)
        for name, amount in amounts.items()
    }
    return df.join(offsets_df, [*keys, block]).withColumns(prefix_sums).drop("_start")


def pair_consecutive_rows(
    df: DataFrame, key: str, order: Sequence[str], blocks: Sequence[Column]
) -> DataFrame:
    """Pair consecutive rows per key, returning their `order` columns as `earlier` and `later` structs.

    `blocks` partition a key's ordered rows into progressively finer ranges, such as day and then minute.
    Rows are paired within the finest blocks first. Each block then passes only its first and last row to
    the parent level, where rows are paired across block boundaries.
    """
    df = materialize(df)
    block_cols = [f"_block_{depth}" for depth in range(len(blocks))]
    row = struct(*order)
    ranges_df = df.select(
        key, *alias_columns(**dict(zip(block_cols, blocks)), first=row, last=row)
    )
    pair_dfs = []
    for depth in range(len(block_cols), -1, -1):
        partition_cols = [key, *block_cols[:depth]]
        previous_row = lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        pair_dfs.append(
            ranges_df.select(
                key, *alias_columns(earlier=previous_row, later=col("first"))
            )
        )
        ranges_df = ranges_df.groupBy(*partition_cols).agg(
            *alias_columns(first=F.min("first"), last=F.max("last"))
        )
    return union_by_name(pair_dfs).filter(col("earlier").isNotNull())


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row `num_copies` times (must be positive), distributing large counts across tasks."""
    batches_df = df.withColumn(
        "_made", explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_TASK)))
    )
    repartitioned_df = batches_df.repartition(
        shuffle_partitions(df), *map(column, batches_df.columns)
    )
    batch_size = least(num_copies - col("_made"), lit(_COPIES_PER_TASK))
    return repartitioned_df.withColumn(
        "_made", explode(sequence(lit(1), batch_size))
    ).drop("_made")
