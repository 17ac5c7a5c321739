"""Approximate statistics from fixed-size, mergeable sketches. Shuffle size does not grow with row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from porchlight.functions import prices
from porchlight.functions.columns import explode_entries, alias_columns
from porchlight.functions.dates import year_month
from porchlight.operators.cleaning import select_typed
from porchlight.operators.profiling import aggregate_hashes
from porchlight.operators.trends import select_county_sales, explode_trailing_windows
from porchlight.schema import COORDINATE_COLUMNS, COUNTY
from porchlight.scope import Period

# 2^14 registers give a standard error of 0.8 percent in at most 16 kB.
_DISTINCT_LOG_REGISTERS = 14
# A rank error of about 0.35 percent in about 20 kB.
_QUANTILE_SKETCH_SIZE = 800
# A rank error of at most 0.01 percent.
_PERCENTILE_ACCURACY = 10_000

_RATIO_DIVISORS = {
    "price_per_sqft": "living_area",
    "price_ratio": "original_list_price",
    "sale_to_list": "list_price",
}


def ratio_percentiles(
    sold: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each price ratio per county, using sales where both inputs are positive."""
    ratios = {
        name: prices.positive_ratio("close_price", divisor)
        for name, divisor in _RATIO_DIVISORS.items()
    }
    sales = select_typed(sold, COUNTY, "close_price", *_RATIO_DIVISORS.values())
    values = sales.select(COUNTY, explode_entries(ratios, "feature"))
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        values.dropna(subset="value")
        .groupBy(COUNTY, "feature")
        .agg(
            *alias_columns(
                value_count=count("*"),
                estimates=map_from_arrays(lit(list(percentiles)), estimates),
            )
        )
        .select(
            COUNTY,
            "feature",
            "value_count",
            explode("estimates").alias("pct", "estimate"),
        )
        .select(COUNTY, "feature", "pct", "value_count", "estimate")
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    # Hashing lets the sketch handle any data type, as well as empty strings, which it would otherwise ignore.
    estimate = hll_sketch_estimate(hll_sketch_agg("value", _DISTINCT_LOG_REGISTERS))
    agg_exprs = {
        "non_null": count("*"),
        "distinct_estimate": least(estimate, count("*")),
    }
    return aggregate_hashes(df, **agg_exprs).fillna(0)


def monthly_sketches(sold: DataFrame, period: Period) -> DataFrame:
    """Return the row count, a KLL sketch of prices and an HLL sketch of listing keys per county and `month`."""
    return (
        select_county_sales(sold, period, "listing_key")
        .groupBy(COUNTY, "month")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_double("close_price", _QUANTILE_SKETCH_SIZE).alias(
                "price_sketch"
            ),
            hll_sketch_agg("listing_key", _DISTINCT_LOG_REGISTERS).alias(
                "listing_sketch"
            ),
        )
    )


def trailing_summary(
    sketches: DataFrame, period: Period, months: int = 12
) -> DataFrame:
    """Estimate median price and distinct sales per trailing window by merging the output of `monthly_sketches`."""
    merged_price_sketch = kll_merge_agg_double("price_sketch", _QUANTILE_SKETCH_SIZE)
    return (
        explode_trailing_windows(sketches, period, months)
        .groupBy(COUNTY, year_month(col("month")).alias("year_month"))
        .agg(
            F.sum("row_count").alias("row_count"),
            kll_sketch_get_quantile_double(merged_price_sketch, lit(0.5)).alias(
                "median_price_estimate"
            ),
            hll_sketch_estimate(hll_union_agg("listing_sketch")).alias(
                "distinct_sales_estimate"
            ),
        )
    )


def frequent_coordinates(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find points that account for at least `min_share` of the rows with coordinates, such as geocoder defaults.

    A frequent-items sketch yields at most `2 / min_share` candidates, with no false negatives.
    Only the candidates are counted exactly, so the long tail of unique points is never shuffled.
    """
    points = (
        select_typed(df, *COORDINATE_COLUMNS)
        .dropna()
        .withColumn("point", xxhash64(*COORDINATE_COLUMNS))
    )
    candidates = points.stat.freqItems(["point"], min_share / 2).select(
        explode("point_freqItems").alias("nominee")
    )
    is_candidate = col("nominee").isNotNull()
    counts = (
        points.join(broadcast(candidates), col("point") == col("nominee"), "left")
        .groupBy(
            *(when(is_candidate, col(name)).alias(name) for name in COORDINATE_COLUMNS)
        )
        .agg(count("*").alias("row_estimate"))
        .withColumn("located_rows", F.sum("row_estimate").over(Window.partitionBy()))
    )
    return counts.dropna().filter(
        col("row_estimate") / col("located_rows") >= min_share
    )
