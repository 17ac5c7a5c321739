"""Operators for rejecting invalid sales, clipping outliers and repairing coordinates."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    ln,
    stddev_samp,
    struct,
    when,
)

from porchlight.functions import prices
from porchlight.functions.columns import any_of, holds, alias_columns
from porchlight.functions.text import postal_area
from porchlight.operators.cleaning import (
    VALUE_FLAGS,
    check_consistency,
    clean_values,
    filter_in_bounds,
    filter_positive,
    select_typed,
    with_types,
)
from porchlight.operators.frames import union_by_name
from porchlight.operators.quantiles import Quantile, median, summarize
from porchlight.schema import COORDINATE_COLUMNS, COUNTY, RESIDENTIAL
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.sizing import (
    materialize_lookup_with_metrics,
    materialize_if_large,
    hint_join_if_large,
)
from porchlight.sources.scratch import materialize


def with_reject_reason(
    sold_df: DataFrame, upper_quantile: float = 0.99, bounds: BoundingBox = CALIFORNIA
) -> DataFrame:
    """Clean and flag sales, adding a `reject_reason` that is null for rows valid for analysis.

    The final check, `price_tail`, rejects prices above the `upper_quantile` of the county's otherwise valid sales.
    """
    reason = (
        when(~holds(col("property_type") == RESIDENTIAL), "not_residential")
        .when(col("close_price").isNull(), "no_price")
        .when(any_of(VALUE_FLAGS), "invalid_value")
        .when(col("negative_timeline_flag"), "timeline")
        .when(any_of(["missing_coords_flag", "out_of_state_flag"]), "coordinates")
    )
    flagged_df = check_consistency(clean_values(sold_df), bounds).withColumns(
        {"reject_reason": reason, "_county": _null_safe_county()}
    )
    is_valid = col("reject_reason").isNull()
    valid_prices_df = materialize_if_large(
        flagged_df.filter(is_valid).select("_county", "close_price")
    )
    thresholds_df = summarize(
        valid_prices_df, ["_county"], _limit=Quantile("close_price", upper_quantile)
    )
    tail_reason = when(col("close_price") > col("_limit"), "price_tail")
    joined_df = flagged_df.join(hint_join_if_large(thresholds_df), "_county", "left")
    return joined_df.withColumn(
        "reject_reason", coalesce("reject_reason", tail_reason)
    ).drop("_county", "_limit")


def clip_price_per_sqft(sold_df: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return each county's price per square foot range after iterative sigma clipping converges.

    Each iteration removes sales whose log price per square foot is more than `num_stddevs` standard
    deviations from the mean of those remaining. Retained values always form an interval, so the state is
    just one row per county. The sales are never rewritten, and converged counties skip later iterations.
    """
    sales_df = filter_positive(
        select_typed(sold_df, COUNTY, "close_price", "living_area"),
        "close_price",
        "living_area",
    )
    unit_price = prices.price_per_sqft()
    prices_df = materialize(
        sales_df.select(
            *alias_columns(
                county=_null_safe_county(), price=unit_price, x=ln(unit_price)
            )
        )
    )

    def is_outlier(x: Column) -> Column:
        return F.abs(x - col("mean_x")) > num_stddevs * col("spread_x")

    min_x, max_x = col("min_x"), col("max_x")
    has_outliers = holds((min_x < max_x) & (is_outlier(min_x) | is_outlier(max_x)))
    remaining_df = prices_df.withColumn("all_rows", lit(None).cast("bigint"))
    converged_dfs = []
    for iteration in count():
        stats_df = _compute_clipping_stats(remaining_df).withColumns(
            {"unstable": has_outliers, "rounds": lit(iteration)}
        )
        stats_df, metrics = materialize_lookup_with_metrics(
            stats_df, unstable=count_if("unstable")
        )
        converged_dfs.append(stats_df.filter(~col("unstable")))
        if not metrics["unstable"]:
            break
        is_inlier = col("x").between(min_x, max_x) & ~is_outlier(col("x"))
        remaining_df = prices_df.join(stats_df.filter("unstable"), "county").filter(
            is_inlier
        )

    return union_by_name(converged_dfs).select(
        "county.*",
        "rounds",
        "kept_rows",
        (col("all_rows") - col("kept_rows")).alias("removed_rows"),
        "min_price_per_sqft",
        "max_price_per_sqft",
        "mean_price_per_sqft",
    )


def repair_coordinates(df: DataFrame, bounds: BoundingBox = CALIFORNIA) -> DataFrame:
    """Return the rows with missing or invalid coordinates, applying the first `repair` that succeeds.

    Repairs are tried in order: flip the longitude's sign, swap the coordinates, then impute the postal
    area's median coordinates. If all fail, `repair` is `none` and the coordinates are null.
    """
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    typed_df = with_types(df, COORDINATE_COLUMNS).withColumn(
        "_area", postal_area(col("postal_code"))
    )
    valid_df = filter_in_bounds(typed_df, bounds).filter(col("_area").isNotNull())
    medians_df = summarize(
        valid_df,
        ["_area"],
        _latitude=median("latitude"),
        _longitude=median("longitude"),
    )

    def try_repair(method: str, lat: Column, lon: Column) -> Column:
        candidate = struct(
            *alias_columns(repair=lit(method), latitude=lat, longitude=lon)
        )
        return when(bounds.contains(lat, lon), candidate)

    first_valid = coalesce(
        try_repair("sign", latitude, -longitude),
        try_repair("swap", longitude, latitude),
        try_repair("postal_median", col("_latitude"), col("_longitude")),
    )
    repaired_cols = {"repair": coalesce(first_valid["repair"], lit("none"))} | {
        name: first_valid[name] for name in COORDINATE_COLUMNS
    }
    invalid_df = typed_df.filter(~holds(bounds.contains(latitude, longitude)))
    return (
        invalid_df.join(hint_join_if_large(medians_df), "_area", "left")
        .withColumns(repaired_cols)
        .select(*df.columns, "repair")
    )


def _null_safe_county() -> Column:
    """Wrap the county in a struct to make it a null-safe join key."""
    return struct(COUNTY)


def _compute_clipping_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("county").agg(
        *alias_columns(
            all_rows=coalesce(F.max("all_rows"), F.count("*")),
            kept_rows=F.count("*"),
            mean_x=avg("x"),
            spread_x=stddev_samp("x"),
            min_x=F.min("x"),
            max_x=F.max("x"),
            min_price_per_sqft=F.min("price"),
            max_price_per_sqft=F.max("price"),
            mean_price_per_sqft=avg("price"),
        )
    )
