"""Grouped aggregation with exact quantiles, without collecting a large group in a single task.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module instead finds the
target ranks by iterative histogram refinement, using the same algorithm for any input size. In each pass:

1. Compute the count, min and max per logarithmic bucket. This is partially aggregated before the shuffle.
2. Use cumulative counts to locate the bucket containing each target rank.
3. A rank is *resolved* if it is first or last in its bucket, or if the bucket has only one distinct value.

The next pass uses finer buckets and counts only the values in buckets with an unresolved rank. Days and counts
usually resolve in one pass, and prices and ratios in two. Of a double's 52 mantissa bits, the coarse buckets
resolve 8 and the fine buckets another 22; a third pass groups by exact value. As a result, no window partition
exceeds a few million rows regardless of data size or skew, and each pass materializes one row per rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from porchlight.functions.columns import column, alias_columns
from porchlight.functions.numeric import log_bucket
from porchlight.operators.frames import union_by_name
from porchlight.sizing import (
    materialize_lookup,
    apply_join_hint,
    estimate_row_bytes,
    materialize_with_metrics,
)
from porchlight.sources.scratch import materialize

_COARSE_BUCKETS_PER_DOUBLING = 2**8
_FINE_BUCKETS_PER_DOUBLING = 2**30

_BUCKET_KEYS = ["group", "measure", "coarse"]
_TARGET_COLUMNS = ["quantile", "position", "overall_rank"]

# Index of a constant measure that every row contributes to. Its single bucket covers the whole group, so the
# first pass also computes the non-quantile aggregates.
_WHOLE_GROUP = 0


@dataclass(frozen=True)
class Quantile:
    """The interpolated value at position `(n - 1) * fraction` of a column's sorted non-null values."""

    column: str
    fraction: float


def median(name: str) -> Quantile:
    return Quantile(name, 0.5)


def summarize(
    df: DataFrame,
    by: Sequence[str],
    *,
    weight: str | None = None,
    **measures: Column | Quantile,
) -> DataFrame:
    """Aggregate like `df.groupBy(by).agg(...)`, with support for exact `Quantile` measures. The passes run eagerly.

    Null keys form their own group. `weight` optionally names a column of positive frequency weights, which
    apply to the quantiles only; other aggregates are unaffected.
    """
    spec = _SummarySpec(measures)
    values, histogram = spec.count_buckets(df, by, col(weight) if weight else lit(1))
    pass_results = _resolve_ranks(spec.wanted_ranks(histogram), lambda _: values)
    if not by:
        # A global aggregate returns one row even for empty input. A real total takes precedence over this fallback.
        empty_total = (
            df.limit(0)
            .agg(spec.ordinary.alias("ordinary"))
            .withColumn("group", _group_key(by))
        )
        pass_results.append(empty_total.withColumn("group_rows", lit(0)))
    return spec.results(pass_results).select(*map(column, by), *measures)


def summarize_cube(
    df: DataFrame, dimensions: Mapping[str, str], **measures: Column | Quantile
) -> DataFrame:
    """Aggregate like `summarize` over every subset of the dimensions. Non-quantile measures must be counts or sums.

    `dimensions` maps each boolean output flag to its grouping column. The flag is true when that column was
    grouped by, which distinguishes a null key from a subtotal's null. Buckets are counted at the finest grain
    and rolled up, so only the distinct candidate values for unresolved ranks are replicated across subtotals.
    """
    spec = _SummarySpec(measures)
    subtotal_key = explode(_subtotal_keys(dimensions))
    values, base_histogram = spec.count_buckets(df, list(dimensions.values()), lit(1))
    buckets = (
        materialize(base_histogram)
        .withColumn("finest", col("group"))
        .withColumn("group", subtotal_key)
    )
    sums = struct(
        *(
            F.sum(col("ordinary")[name]).alias(name)
            for name in base_histogram.schema["ordinary"].dataType.names
        )
    )

    def get_candidates(unresolved_ranks: DataFrame) -> DataFrame:
        target_buckets = (
            buckets.join(unresolved_ranks, _BUCKET_KEYS, "left_semi")
            .select("finest", *_BUCKET_KEYS[1:])
            .toDF(*_BUCKET_KEYS)
        )
        candidates = values.join(
            materialize_lookup(target_buckets.distinct()), _BUCKET_KEYS, "left_semi"
        )
        return (
            candidates.groupBy(*_BUCKET_KEYS, "value")
            .agg(F.sum("rows").alias("rows"))
            .withColumn("group", subtotal_key)
        )

    histogram = buckets.groupBy(*_BUCKET_KEYS).agg(
        *_bucket_stats(col("rows"), "low", "high"), sums.alias("ordinary")
    )
    return spec.results(_resolve_ranks(spec.wanted_ranks(histogram), get_candidates))


class _SummarySpec:
    """The measures of one aggregation. Each quantile input column has a 1-based `measure` index."""

    def __init__(self, measures: Mapping[str, Column | Quantile]) -> None:
        self.names = list(measures)
        self.quantiles = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, Quantile)
        }
        self.columns = list(
            dict.fromkeys(quantile.column for quantile in self.quantiles.values())
        )
        agg_exprs = {
            name: measure
            for name, measure in measures.items()
            if name not in self.quantiles
        }
        self.ordinary = struct(*alias_columns(_rows=count("*"), **agg_exprs))

    def count_buckets(
        self, df: DataFrame, by: Sequence[str], frequency: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the values with their coarse buckets, and a histogram of `rows`, `low`, `high` and `ordinary`."""
        measure_values = array(
            lit(0.0), *(column(name).cast("double") for name in self.columns)
        )
        values = df.select(
            "*", posexplode(measure_values).alias("_measure", "_value")
        ).filter("_value IS NOT NULL")
        coarse_bucket = log_bucket("_value", _COARSE_BUCKETS_PER_DOUBLING)
        keys = alias_columns(
            group=_group_key(by), measure=col("_measure"), coarse=coarse_bucket
        )
        histogram = values.groupBy(*keys).agg(
            *_bucket_stats(frequency, "_value", "_value"),
            self.ordinary.alias("ordinary"),
        )
        return (
            values.select(*keys, *alias_columns(rows=frequency, value=col("_value"))),
            histogram,
        )

    def wanted_ranks(self, histogram: DataFrame) -> DataFrame:
        """Return each quantile's floor and ceiling ranks per group, plus a row with the non-quantile aggregates."""
        targets = [
            (self.columns.index(quantile.column) + 1, float(quantile.fraction))
            for quantile in self.quantiles.values()
        ]
        target_exprs = (
            f"({index} AS quantile, {measure} AS of_measure, (total - 1) * {fraction!r}D AS position)"
            for index, (measure, fraction) in enumerate([*targets, (_WHOLE_GROUP, 0.0)])
        )
        total_expr = "sum(rows) OVER (PARTITION BY group, measure) AS total"
        ranks = (
            histogram.selectExpr(
                "*", _rows_before_sql(["group", "measure"], "coarse"), total_expr
            )
            .selectExpr("*", f"inline(array({', '.join(target_exprs)}))")
            .filter("of_measure = measure")
            .selectExpr(
                "*",
                "explode(sequence(floor(position), ceil(position))) AS overall_rank",
            )
            .selectExpr(
                "*",
                "overall_rank AS rank",
                f"if(measure = {_WHOLE_GROUP}, rows, NULL) AS group_rows",
            )
        )
        return _locate_rank_buckets(ranks, "group_rows", "ordinary")

    def results(self, pass_results: Sequence[DataFrame]) -> DataFrame:
        quantile_exprs = {
            name: _interpolate_quantile(index)
            for index, name in enumerate(self.quantiles)
        }
        aggregates = max_by("ordinary", "group_rows")
        per_group = union_by_name(pass_results).groupBy("group")
        per_group = per_group.agg(
            *(
                quantile_exprs.get(name, aggregates[name]).alias(name)
                for name in self.names
            )
        )
        return per_group.select("group.*", *self.names)


def _resolve_ranks(
    ranks: DataFrame, get_candidates: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Refine buckets until all ranks resolve. Return one DataFrame per pass; each rank has `found` set in one."""
    pass_results = []
    is_unresolved = col("found").isNull()
    for finer_bucket in (log_bucket("value", _FINE_BUCKETS_PER_DOUBLING), col("value")):
        ranks, metrics = materialize_with_metrics(
            ranks, open_bytes=F.sum(when(is_unresolved, estimate_row_bytes()))
        )
        pass_results.append(ranks)
        if not metrics["open_bytes"]:
            return pass_results
        rank_keys = [*_BUCKET_KEYS, *_TARGET_COLUMNS, "rank"]
        unresolved_ranks = apply_join_hint(
            ranks.filter(is_unresolved).select(*rank_keys, "low", "high"),
            metrics["open_bytes"],
        )
        candidates = (
            get_candidates(unresolved_ranks)
            .join(unresolved_ranks, _BUCKET_KEYS)
            .filter("value BETWEEN low AND high")
        )
        buckets = candidates.groupBy(*rank_keys, finer_bucket.alias("finer")).agg(
            *_bucket_stats(col("rows"), "value", "value")
        )
        ranks = _locate_rank_buckets(
            buckets.selectExpr(
                "*", _rows_before_sql(["group", *_TARGET_COLUMNS], "finer")
            )
        )
    return [*pass_results, materialize(ranks)]


def _locate_rank_buckets(ranks: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the bucket containing each rank, make the rank relative to it, and set `found` if it is resolved."""
    return ranks.filter("rank >= rows_before AND rank < rows_before + rows").selectExpr(
        *_BUCKET_KEYS,
        *_TARGET_COLUMNS,
        "rank - rows_before AS rank",
        "low",
        "high",
        "CASE WHEN low = high OR rank = rows_before THEN low WHEN rank = rows_before + rows - 1 THEN high END AS found",
        *extra_columns,
    )


def _group_key(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a null-safe join key, since structs with null fields compare equal."""
    return struct(*map(column, by), lit(True).alias("_whole"))


def _subtotal_keys(dimensions: Mapping[str, str]) -> Column:
    """Map a finest-grain `group` to an array of keys, one per grouping set."""

    def build_subtotal_key(grouping_mask: tuple[bool, ...]) -> Column:
        flags = {
            flag: lit(is_grouped) for flag, is_grouped in zip(dimensions, grouping_mask)
        }
        keys = {
            name: when(lit(is_grouped), col("group")[name])
            for name, is_grouped in zip(dimensions.values(), grouping_mask)
        }
        return struct(*alias_columns(**flags, **keys))

    return array(
        *map(build_subtotal_key, product((True, False), repeat=len(dimensions)))
    )


def _bucket_stats(frequency: Column, low: str, high: str) -> list[Column]:
    return alias_columns(rows=F.sum(frequency), low=F.min(low), high=F.max(high))


def _rows_before_sql(keys: Sequence[str], bucket: str) -> str:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {bucket} ROWS UNBOUNDED PRECEDING"
    )
    return f"sum(rows) OVER ({window_spec}) - rows AS rows_before"


def _interpolate_quantile(index: int) -> Column:
    """Interpolate with the same arithmetic as Spark's `percentile`, so the resulting doubles are identical."""
    filter_clause = f"FILTER (WHERE quantile = {index})"
    low = f"min(found) {filter_clause}"
    high = f"max(found) {filter_clause}"
    pos = f"max(position) {filter_clause}"
    return expr(
        f"if({low} = {high}, {low}, (ceil({pos}) - {pos}) * {low} + ({pos} - floor({pos})) * {high})"
    )
