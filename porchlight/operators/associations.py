"""Column associations: functional dependencies between raw values and correlations between numeric columns."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnan,
    left,
    lit,
    nvl2,
    posexplode,
    struct,
    try_divide,
    when,
)

from porchlight.functions.columns import column, alias_columns
from porchlight.functions.numeric import log_bucket
from porchlight.operators.cleaning import coerce_numbers
from porchlight.operators.frames import constant_table, present_columns
from porchlight.operators.keyed import with_prefix_sums
from porchlight.schema import OVERLAP_GROUPS
from porchlight.sizing import apply_join_hint, repartition_for_parallelism
from porchlight.sources.scratch import materialize

# Values are ranked within narrow log-scale buckets, so no single task ranks an entire column.
_BLOCKS_PER_DOUBLING = 2**16


def column_dependencies(
    df: DataFrame, groups: Mapping[str, Sequence[str]] = OVERLAP_GROUPS
) -> DataFrame:
    """Measure functional dependencies between the columns of each group to identify redundant columns.

    `paired_rows` have both values, and `target_only_rows` have a target but no source. Among paired rows,
    `source_values` counts distinct sources, `ambiguous_values` counts sources with multiple targets, and
    `agreeing_rows` counts rows with their source's most frequent target. A target is `derivable` if the source
    alone always determines it. Values are compared exactly, and only null and NaN count as missing.

    The table is scanned once, and rows are pre-aggregated by value pair before the shuffle.
    """
    pairs = [
        (*pair, label)
        for label, members in groups.items()
        for pair in combinations([name for name in members if name in df.columns], 2)
    ]
    directed_pairs = [(2 * index, *pair) for index, pair in enumerate(pairs)]
    directed_pairs += [
        (pair_id + 1, second, first, label)
        for pair_id, first, second, label in directed_pairs
    ]
    pair_schema = (
        "pair int, source_column string, target_column string, overlap_group string"
    )
    stack_expr = (
        "stack(2, 2 * pair, a, b, 2 * pair + 1, b, a) AS (pair, source, target)"
    )
    source_stats = (
        _count_value_pairs(df, pairs)
        .selectExpr(stack_expr, "count")
        .filter(col("target").isNotNull())
        .groupBy("pair", "source")
        .agg(
            *alias_columns(
                rows=F.sum("count"), targets=count("*"), commonest=F.max("count")
            )
        )
    )
    has_source = col("source").isNotNull()
    counts = {
        "paired_rows": F.sum(when(has_source, col("rows"))),
        "target_only_rows": F.sum(when(~has_source, col("rows"))),
        "source_values": count("source"),
        "ambiguous_values": count_if(has_source & (col("targets") > 1)),
        "agreeing_rows": F.sum(when(has_source, col("commonest"))),
    }
    return (
        constant_table(df.sparkSession, directed_pairs, pair_schema)
        .join(
            broadcast(source_stats.groupBy("pair").agg(*alias_columns(**counts))),
            "pair",
            "left",
        )
        .drop("pair")
        .fillna(0, list(counts))
        .withColumn("agreement", try_divide("agreeing_rows", "paired_rows"))
        .withColumn("derivable", col("ambiguous_values") + col("target_only_rows") == 0)
    )


def correlations(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Correlate each column pair (`column_a` < `column_b`) over the `pair_count` rows where both are non-null.

    `pearson` is computed on the values and `spearman` on their exact ranks within those rows, with ties given
    their average rank. Both are null if there are fewer than two rows or either column is constant.

    Only distinct values are ranked, for all column pairs at once. The ranks are joined back to the rows, which
    are shuffled only when a column has too many distinct values to broadcast.
    """
    names = sorted(present_columns(df, names))
    numeric_df = coerce_numbers(
        repartition_for_parallelism(df.select(*map(column, names))), names
    )
    numeric_df = materialize(
        numeric_df.select(
            array(*map(column, names)).cast("array<double>").alias("numbers")
        )
    )
    counts = materialize(_count_pairwise_non_null(numeric_df, len(names)))
    column_stats = _collect_column_stats(counts, len(names))

    def get_pair_stats(index: int, other_index: int) -> Row:
        return (
            column_stats[index].partners[other_index]
            if index in column_stats
            else Row(rows=0, low=None, high=None)
        )

    pairs = list(combinations(range(len(names)), 2))
    non_constant_pairs = [
        (a, b)
        for a, b in pairs
        if all(
            stats.low != stats.high
            for stats in (get_pair_stats(a, b), get_pair_stats(b, a))
        )
    ]
    report_rows = [
        (a, b, names[a], names[b], get_pair_stats(a, b).rows) for a, b in pairs
    ]
    report = constant_table(
        df.sparkSession,
        report_rows,
        "a int, b int, column_a string, column_b string, pair_count long",
    )
    if not non_constant_pairs:
        return report.drop("a", "b").withColumns(
            dict.fromkeys(("pearson", "spearman"), lit(None).cast("double"))
        )
    pair_structs = (
        f"({a} AS a, {b} AS b, {_min_max_scale_sql(get_pair_stats(a, b))} AS of_a, {_min_max_scale_sql(get_pair_stats(b, a))} AS of_b)"
        for a, b in non_constant_pairs
    )
    x, y = (
        f"(numbers[{side}] / of_{side}.unit - of_{side}.low) / of_{side}.span"
        for side in "ab"
    )
    coefficients = (
        _with_ranks(
            numeric_df,
            counts,
            {index: row.distinct for index, row in column_stats.items()},
            len(names),
        )
        .selectExpr("*", f"inline(array({', '.join(pair_structs)}))")
        .filter("numbers[a] IS NOT NULL AND numbers[b] IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            *alias_columns(
                pearson=expr(f"corr({x}, {y})"),
                spearman=expr("corr(ranks[a][b], ranks[b][a])"),
            )
        )
    )
    return report.join(broadcast(coefficients), ["a", "b"], "left").drop("a", "b")


def _count_value_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Count rows by column `pair` and values `a` and `b`. A value paired with null becomes an empty string."""
    names = sorted({name for pair in pairs for name in pair[:2]})
    types = dict(df.dtypes)

    def normalize_value(name: str) -> Column:
        value = column(name)
        return (
            when(~isnan(value), value + 0.0)
            if types[name] in ("float", "double")
            else value
        ).cast("string")

    pair_indices = lit(
        [[names.index(first), names.index(second)] for first, second, _ in pairs]
    ).cast("array<array<int>>")
    values = array(*map(normalize_value, names)).cast("array<string>").alias("values")
    exploded = (
        repartition_for_parallelism(df)
        .select(values)
        .select("values", posexplode(pair_indices).alias("pair", "places"))
    )
    a, b = (col("values")[col("places")[side]] for side in (0, 1))
    group_keys = alias_columns(
        a=nvl2(b, a, left(a, lit(0))), b=nvl2(a, b, left(b, lit(0)))
    )
    return exploded.groupBy("pair", *group_keys).count()


def _count_pairwise_non_null(numeric_df: DataFrame, num_columns: int) -> DataFrame:
    """For each column index (`place`) and `value`, count the rows where column n is non-null as `with_<n>`."""
    exploded = numeric_df.select(
        "numbers", posexplode("numbers").alias("place", "value")
    ).dropna(subset="value")
    counts = (
        count(col("numbers")[other_index]).alias(f"with_{other_index}")
        for other_index in range(num_columns)
    )
    return (
        exploded.groupBy("place", "value")
        .agg(*counts)
        .withColumn("block", log_bucket("value", _BLOCKS_PER_DOUBLING))
    )


def _collect_column_stats(counts: DataFrame, num_columns: int) -> dict[int, Row]:
    """Collect each column's `distinct` count and its pairwise non-null count (`rows`), min (`low`) and max (`high`)."""

    def aggregate_pair_stats(other_index: int) -> Column:
        value = when(col(f"with_{other_index}") > 0, col("value"))
        return struct(
            *alias_columns(
                rows=F.sum(f"with_{other_index}"), low=F.min(value), high=F.max(value)
            )
        )

    stats = counts.groupBy("place").agg(
        *alias_columns(
            distinct=count("*"),
            partners=array(*map(aggregate_pair_stats, range(num_columns))),
        )
    )
    return {row.place: row for row in stats.collect()}


def _with_ranks(
    numeric_df: DataFrame,
    counts: DataFrame,
    distinct_counts: Mapping[int, int],
    num_columns: int,
) -> DataFrame:
    """Add `ranks`, where `[a][b]` is the average rank of column `a`'s value among rows with non-null `b`."""
    count_columns = {
        f"below_{other_index}": col(f"with_{other_index}")
        for other_index in range(num_columns)
    }
    mean_ranks = array(
        *(
            col(prefix_sum) + (tie_count + 1) / 2
            for prefix_sum, tie_count in count_columns.items()
        )
    )
    ranked = with_prefix_sums(counts, ["place"], "block", ["value"], **count_columns)
    ranked = materialize(
        ranked.select("place", "value", mean_ranks.alias("ranks")),
        partition_by=["place"],
    )
    for index in range(num_columns):
        column_ranks = (
            ranked.filter(col("place") == index)
            .drop("place")
            .toDF(f"value_{index}", f"ranks_{index}")
        )
        lookup = apply_join_hint(
            column_ranks, distinct_counts.get(index, 0) * 8 * (num_columns + 8)
        )
        numeric_df = numeric_df.join(
            lookup, col("numbers")[index] == col(f"value_{index}"), "left"
        )
    return numeric_df.select(
        "numbers",
        array(*(f"ranks_{index}" for index in range(num_columns))).alias("ranks"),
    )


def _min_max_scale_sql(stats: Row) -> str:
    """Return SQL constants for min-max scaling to avoid overflow and cancellation. Division by `unit` is exact."""
    unit = math.ldexp(0.5, math.frexp(max(-stats.low, stats.high))[1])
    return f"({unit!r}D AS unit, {stats.low / unit!r}D AS low, {stats.high / unit - stats.low / unit!r}D AS span)"
