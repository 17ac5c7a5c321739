"""Valuation of each sale from nearby recent sales, using an exact k-nearest-neighbour join.

Comparing every sale with all others within the full radius would be quadratic in the density. But a sale
with enough neighbours within a smaller radius cannot have nearer ones outside it, so the search is staged:

* Sales at a high-volume site, such as an apartment building or a geocoder's default point, first check the
  immediately preceding sales at the same coordinates.
* Sales in a dense grid cell first search a quarter of the radius, recursing while the cell is still dense.
* Only the remaining sales search the full radius. There are few per cell, or they would have matched each
  other, so the number of comparisons stays linear in the number of sales.
* Sales of the same listing cannot match each other. A listing with many sales in a cell therefore gets its
  own join bucket (`lane`) there, which only other listings probe.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    lit,
    make_dt_interval,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)

from porchlight.functions import prices
from porchlight.functions.columns import alias_columns, rank_by
from porchlight.functions.geometry import Grid, great_circle_m, reach_in_degrees
from porchlight.functions.numeric import array_median
from porchlight.operators.cleaning import (
    filter_in_bounds,
    filter_positive,
    select_typed,
)
from porchlight.schema import COORDINATE_COLUMNS
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.sizing import (
    materialize_lookup,
    materialize_lookup_with_metrics,
    shuffle_partitions,
    hint_join_if_large,
)
from porchlight.sources.scratch import materialize

_SITE_COLUMNS = list(COORDINATE_COLUMNS)
_SALE_COLUMNS = [
    "listing_key",
    "close_date",
    "close_price",
    "living_area",
    *_SITE_COLUMNS,
]
_CELL_KEYS = ["cell_row", "cell_column", "era"]

_RADIUS_STEP = 4
_MIN_RADIUS_M = 0.01
_PROBES_PER_SALT = 500
_MIN_SALES_PER_BUCKET = 16


@dataclass(frozen=True)
class SearchConfig:
    """Criteria for a comparable sale. The density threshold `crowd` affects performance only, never the result."""

    count: int = 5
    radius_m: float = 2000.0
    max_age_days: int = 180
    bounds: BoundingBox = CALIFORNIA
    crowd: int = 200

    def era(self) -> Column:
        """Return the sale's time bucket. Its comparables fall in the same bucket or the previous one."""
        return floor(unix_date(col("close_date").cast("date")) / self.max_age_days)

    def grid(self) -> Grid:
        """Return a grid with cells as wide as the search circle, which therefore overlaps at most four."""
        height, width = reach_in_degrees(self.radius_m, self.bounds)
        return Grid(self.bounds, 2 * height, 2 * width)

    def is_complete(self) -> Column:
        return size("unit_prices") == self.count


def comparable_sales(sold: DataFrame, search: SearchConfig | None = None) -> DataFrame:
    """Estimate each distinct geocoded sale's price from the median price per square foot of its comparables.

    Comparables are the nearest sales of other listings that closed strictly earlier, within the maximum age
    and radius. Ties go to the later sale, then the lower key, then the lower price per square foot.
    """
    search = search or SearchConfig()
    sales = filter_positive(
        select_typed(sold, *_SALE_COLUMNS).dropna(), "close_price", "living_area"
    )
    matched = _match(
        materialize(filter_in_bounds(sales, search.bounds).distinct()), search
    )
    median_unit_price = array_median(col("unit_prices"))
    return matched.select(
        *_SALE_COLUMNS,
        *alias_columns(
            comparable_count=size("unit_prices"),
            median_price_per_sqft=median_unit_price,
            estimated_price=median_unit_price * col("living_area"),
        ),
    )


def _match(sales: DataFrame, search: SearchConfig) -> DataFrame:
    """Add `unit_prices`, the prices per square foot of each sale's comparables."""
    candidates = sales.select(
        "listing_key",
        "close_date",
        *_SITE_COLUMNS,
        prices.price_per_sqft().alias("unit_price"),
    )
    hot_sites = _lookup_or_none(
        sales.groupBy(*_SITE_COLUMNS)
        .count()
        .filter(col("count") > search.crowd)
        .select(*_SITE_COLUMNS)
    )
    if hot_sites is None:
        return _match_by_density(sales, candidates, search)
    candidates = materialize(_prune_candidates(candidates, search))
    site_matches = _match_same_site(
        sales, candidates.join(hot_sites, _SITE_COLUMNS, "left_semi"), search
    )
    pending = materialize(
        site_matches.filter(~search.is_complete()).select(*_SALE_COLUMNS)
    )
    return site_matches.filter(search.is_complete()).unionByName(
        _match_by_density(pending, candidates, search)
    )


def _prune_candidates(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    """Drop candidates that can never be selected because enough others always win the tie-break.

    Sales with the same site and timestamp have a fixed order. Keep `count` per listing key and twice that in
    total, so the top `count` remain after a sale excludes its own listing.
    """
    partition_keys = [*_SITE_COLUMNS, "close_date"]
    ranked_per_listing = candidates.withColumn(
        "place", rank_by("unit_price", within=[*partition_keys, "listing_key"])
    )
    ranked_per_site = ranked_per_listing.filter(
        col("place") <= search.count
    ).withColumn("place", rank_by("listing_key", "unit_price", within=partition_keys))
    return ranked_per_site.filter(col("place") <= 2 * search.count).drop("place")


def _match_same_site(
    sales: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find zero-distance comparables among the few preceding close timestamps at each sale's own site."""
    closings = candidates.groupBy(*_SITE_COLUMNS, "close_date").agg(
        sort_array(collect_list(struct("listing_key", "unit_price"))).alias("closed")
    )
    history = hint_join_if_large(
        _with_recent_closings(closings, search).select(
            *_SITE_COLUMNS, "close_date", "recent"
        )
    )
    other_listings = F.filter(
        "recent", lambda candidate: candidate["listing_key"] != col("listing_key")
    )
    unit_prices = coalesce(
        F.slice(other_listings["unit_price"], 1, search.count),
        array().cast("array<double>"),
    )
    return sales.join(history, [*_SITE_COLUMNS, "close_date"], "left").select(
        *_SALE_COLUMNS, unit_prices.alias("unit_prices")
    )


def _with_recent_closings(closings: DataFrame, search: SearchConfig) -> DataFrame:
    """Add `recent`: the `closed` entries of the site's few preceding timestamps in the same time bucket.

    The window is first partitioned by site and hour. Only the first and last few timestamps of each hour
    go through a second window over the whole time bucket.
    """
    lookback = search.count + 1

    def with_lookback(df: DataFrame, time_bucket: Column) -> DataFrame:
        latest_first = Window.partitionBy(*_SITE_COLUMNS, time_bucket).orderBy(
            desc("close_date")
        )
        preceding = collect_list("closed").over(latest_first.rowsBetween(1, lookback))
        return df.withColumns(
            {"before": preceding, "place": row_number().over(latest_first)}
        )

    hour = unix_date(col("close_date").cast("date")) * 24 + F.hour("close_date")
    hourly = with_lookback(closings, hour).withColumn(
        "is_early", size("before") < lookback
    )
    hour_start_rows = with_lookback(
        hourly.filter(col("is_early") | (col("place") <= lookback)), search.era()
    ).filter("is_early")
    return (
        hourly.filter(~col("is_early"))
        .unionByName(hour_start_rows)
        .withColumn("recent", flatten("before"))
    )


def _match_by_density(
    sales: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Match within the radius, recursively trying a smaller radius first for sales in dense cells."""
    sales_with_cell = _with_cell(sales, search)
    has_multiple_sites = (F.min("latitude") < F.max("latitude")) | (
        F.min("longitude") < F.max("longitude")
    )
    cells = sales_with_cell.groupBy(*_CELL_KEYS).agg(
        ((F.count("*") > search.crowd) & has_multiple_sites).alias("crowded")
    )
    dense_cells = (
        _lookup_or_none(cells.filter("crowded").select(*_CELL_KEYS))
        if search.radius_m > _MIN_RADIUS_M
        else None
    )
    if dense_cells is None:
        return _match_in_radius(sales, candidates, search)

    narrow_search = replace(search, radius_m=search.radius_m / _RADIUS_STEP)
    narrow_matches = materialize(
        _match_by_density(
            sales_with_cell.join(dense_cells, _CELL_KEYS, "left_semi"),
            candidates,
            narrow_search,
        )
    )
    sparse_sales = sales_with_cell.join(dense_cells, _CELL_KEYS, "left_anti").select(
        *_SALE_COLUMNS
    )
    pending = sparse_sales.union(
        narrow_matches.filter(~search.is_complete()).select(*_SALE_COLUMNS)
    )
    return narrow_matches.filter(search.is_complete()).unionByName(
        _match_in_radius(pending, candidates, search)
    )


def _match_in_radius(
    sales: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare each sale with the candidates in the surrounding cells, and keep the nearest `count`."""
    grid = search.grid()
    latitude = col("latitude")
    longitude = col("longitude")
    closed_at = col("close_date")
    lat_radius = grid.cell_height / 2
    lon_radius = grid.cell_width / 2
    probes = (
        sales.select(*_SALE_COLUMNS)
        .withColumn(
            "cell_row", grid.each_row(latitude - lat_radius, latitude + lat_radius)
        )
        .withColumn(
            "cell_column",
            grid.each_column(longitude - lon_radius, longitude + lon_radius),
        )
        .withColumn("era", explode(array(search.era() - 1, search.era())))
    )
    distance = great_circle_m(
        latitude, longitude, col("other.latitude"), col("other.longitude")
    )
    pairs = (
        _pair_up(probes, _with_cell(candidates, search), search)
        .filter(col("other.listing_key") != col("listing_key"))
        .filter(col("other.close_date") < closed_at)
        .filter(
            col("other.close_date")
            >= closed_at - make_dt_interval(lit(search.max_age_days))
        )
        .withColumn("distance", distance)
        .filter(col("distance") <= search.radius_m)
    )
    rank = rank_by(
        "distance",
        desc("other.close_date"),
        "other.listing_key",
        "other.unit_price",
        within=_SALE_COLUMNS,
    )
    nearest = (
        pairs.withColumn("place", rank)
        .filter(col("place") <= search.count)
        .select(*_SALE_COLUMNS, "other.unit_price")
    )
    with_unmatched = nearest.unionByName(
        sales.select(*_SALE_COLUMNS), allowMissingColumns=True
    )
    return with_unmatched.groupBy(*_SALE_COLUMNS).agg(
        collect_list("unit_price").alias("unit_prices")
    )


def _pair_up(
    probes: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Join each probe to its cell's candidates (`other`) on a salted key, skipping its own listing's bucket."""
    listing_key = col("listing_key")
    buckets = col("lanes")
    hot_listings = (
        candidates.groupBy(*_CELL_KEYS, listing_key.alias("lane"))
        .count()
        .filter(col("count") >= _MIN_SALES_PER_BUCKET)
    )
    cell_aggs = alias_columns(
        horizon=F.max("close_date"),
        salts=ceil(F.count("close_date") / _PROBES_PER_SALT),
        lanes=collect_list("lane"),
    )
    cell_stats = (
        probes.unionByName(hot_listings, allowMissingColumns=True)
        .groupBy(*_CELL_KEYS)
        .agg(*cell_aggs)
    )
    cell_stats = materialize_lookup(cell_stats.filter(col("salts") > 0))
    # All other listings share the null bucket. The join key is a struct so that nulls compare equal.
    join_key = struct(*_CELL_KEYS, "lane", "salt").alias("route")
    salted_candidates = (
        # Prune candidates at or after the cell's latest probe, which helps when only its earliest sales are pending.
        candidates.join(cell_stats, _CELL_KEYS)
        .filter(col("close_date") < col("horizon"))
        .withColumn("lane", when(array_contains(buckets, listing_key), listing_key))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        .select(join_key, struct(*candidates.drop(*_CELL_KEYS).columns).alias("other"))
    )
    salted_probes = (
        probes.join(cell_stats, _CELL_KEYS)
        .withColumn(
            "lane",
            explode(
                array_append(
                    array_remove(buckets, listing_key), lit(None).cast("bigint")
                )
            ),
        )
        .withColumn("salt", pmod(xxhash64(*_SALE_COLUMNS), col("salts")))
        .select(join_key, *_SALE_COLUMNS)
    )
    return salted_probes.repartition(shuffle_partitions(salted_probes), "route").join(
        salted_candidates, "route"
    )


def _with_cell(df: DataFrame, search: SearchConfig) -> DataFrame:
    grid = search.grid()
    cell = (grid.row(col("latitude")), grid.column(col("longitude")), search.era())
    return df.withColumns(dict(zip(_CELL_KEYS, cell)))


def _lookup_or_none(df: DataFrame) -> DataFrame | None:
    lookup, metrics = materialize_lookup_with_metrics(df, rows=F.count("*"))
    return lookup if metrics["rows"] else None
