"""Point-in-polygon joins between records and school districts.

A grid index lists the polygons that intersect each cell, reduced to the few edges that determine containment
there. A record joins exactly one cell and tests those edges, however detailed the boundaries are. There is
no row fan-out or re-aggregation, so the join needs no unique row key and also supports streaming DataFrames.
"""

from __future__ import annotations

import hashlib
import math
import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from porchlight import __version__
from porchlight.functions.columns import alias_columns
from porchlight.functions.geometry import (
    Grid,
    edge_distance_m,
    encloses,
    northward,
    reach_in_degrees,
)
from porchlight.operators.boundaries import DISTRICT_COLUMNS, edges
from porchlight.operators.cleaning import (
    filter_category,
    filter_in_bounds,
    select_typed,
    with_types,
)
from porchlight.operators.frames import constant_table, union_by_name, with_columns_once
from porchlight.operators.segments import with_total
from porchlight.schema import COORDINATE_COLUMNS, COUNTY, UNIFIED
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.sizing import materialize_lookup
from porchlight.sources.files import Location
from porchlight.sources.snapshots import NumberedTables

INDEX_SETTING = "spark.porchlight.districtIndexDir"

# About 1.5 kilometres: most cells then lie entirely inside a district, and the rest contain few edges.
_CELL_DEGREES = 1 / 64

_BYTES_PER_EDGE = 48
_BYTES_PER_PIECE = 160

# Districts whose distances are within this tolerance are tied, for example along a shared border.
_TIE_DISTANCE_M = 0.1

_CELL_KEYS = ("_cell_row", "_cell_column")
_POLYGON_ROW_KEYS = (*DISTRICT_COLUMNS, "polygon_no", _CELL_KEYS[0])


def points_within(
    df: DataFrame, districts: DataFrame, district_type: str = UNIFIED
) -> DataFrame:
    """Return one row per geocoded record and containing district. Unmatched records get a null district."""
    geocoded = with_types(df, COORDINATE_COLUMNS).dropna(
        subset=list(COORDINATE_COLUMNS)
    )
    matched = _with_containing_districts(geocoded, districts, [district_type])
    return _flatten_district(
        matched.withColumn("district", explode_outer(array_distinct("districts")))
    )


def assign_district(
    df: DataFrame,
    districts: DataFrame,
    district_type: str = UNIFIED,
    bounds: BoundingBox = CALIFORNIA,
) -> DataFrame:
    """Add `feature_pos` and `district_name` of the first containing district, preserving the row count."""
    matched = _with_containing_districts(df, districts, [district_type], bounds)
    return _flatten_district(matched.withColumn("district", get("districts", 0)))


def label_districts(
    df: DataFrame, districts: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Add one name column per district type in a single join; `labels` maps column names to types."""

    def get_first_district_name(district_type: str) -> Column:
        matches = F.filter(
            "districts", lambda district: district["district_type"] == district_type
        )
        return get(matches, 0)["district_name"]

    name_columns = {
        label: get_first_district_name(district_type)
        for label, district_type in labels.items()
    }
    return (
        _with_containing_districts(df, districts, labels.values())
        .withColumns(name_columns)
        .drop("districts")
    )


def district_coverage(assigned: DataFrame) -> DataFrame:
    """Count rows with a district, without coordinates, and outside every district, per county and in total."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    has_district = col("district_name").isNotNull()
    counts = {
        "total_rows": count("*"),
        "eligible_rows": count_if(has_coordinates),
        "matched_rows": count_if(has_district),
        "no_coordinates_rows": count_if(~has_coordinates),
        "outside_rows": count_if(has_coordinates & ~has_district),
    }
    county_counts = with_total(
        assigned.groupBy(COUNTY).agg(*alias_columns(**counts)), COUNTY
    )
    default_total_row = constant_table(
        assigned.sparkSession, [(True,)], "is_total boolean"
    )
    return (
        union_by_name([county_counts, default_total_row])
        .groupBy("is_total", COUNTY)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in counts))
    )


def nearest_district(
    df: DataFrame,
    districts: DataFrame,
    max_distance_m: float = 2000.0,
    district_type: str = UNIFIED,
    bounds: BoundingBox = CALIFORNIA,
) -> DataFrame:
    """Find the nearest district within `max_distance_m`, if any, for each distinct in-bounds point in no district."""
    points = filter_in_bounds(select_typed(df, *COORDINATE_COLUMNS), bounds)
    unmatched = (
        assign_district(points, districts, district_type, bounds)
        .filter(col("feature_pos").isNull())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count("*").alias("sale_rows"))
    )

    # Replicate each edge to all cells within the search distance, so a point only probes its own cell.
    height, width = reach_in_degrees(max_distance_m + _TIE_DISTANCE_M, bounds)
    grid = Grid(bounds, 2 * height, 2 * width)
    edge_index = (
        edges(filter_category(districts, "district_type", district_type))
        .withColumn(
            _CELL_KEYS[0], grid.each_row(col("south") - height, col("north") + height)
        )
        .withColumn(
            _CELL_KEYS[1], grid.each_column(col("west") - width, col("east") + width)
        )
        .groupBy(*_CELL_KEYS, "feature_pos", "district_name")
        .agg(collect_list("edge").alias("edges"))
        .groupBy(*_CELL_KEYS)
        .agg(
            collect_list(struct("feature_pos", "district_name", "edges")).alias(
                "pieces"
            )
        )
    )
    row_bytes = _BYTES_PER_PIECE * size("pieces") + _BYTES_PER_EDGE * size(
        flatten("pieces.edges")
    )
    latitude, longitude = map(col, COORDINATE_COLUMNS)

    def with_distance(piece: Column) -> Column:
        distances = transform(
            piece["edges"], lambda edge: edge_distance_m(edge, latitude, longitude)
        )
        return piece.withField("distance", array_min(distances)).dropFields("edges")

    # Each point joins one row with no fan-out, so a dense cell is ordinary join skew, which Spark can split.
    points_with_cell = unmatched.withColumns(
        {_CELL_KEYS[0]: grid.row(latitude), _CELL_KEYS[1]: grid.column(longitude)}
    )
    joined = points_with_cell.join(
        materialize_lookup(edge_index, row_bytes=row_bytes), list(_CELL_KEYS), "left"
    )
    candidates = with_columns_once(
        joined, {"districts": transform("pieces", with_distance)}
    )
    candidates = candidates.select(
        *unmatched.columns, "districts", array_min("districts.distance").alias("least")
    )
    in_range = col("least") <= max_distance_m
    tied_districts = F.filter(
        "districts",
        lambda district: district["distance"] <= col("least") + _TIE_DISTANCE_M,
    )
    nearest = _flatten_district(
        candidates.withColumn("district", when(in_range, array_min(tied_districts)))
    )
    return nearest.withColumn(
        "distance_m", when(in_range, F.round("least").cast("bigint"))
    ).drop("least")


def _with_containing_districts(
    df: DataFrame,
    districts: DataFrame,
    district_types: Iterable[str],
    bounds: BoundingBox = CALIFORNIA,
) -> DataFrame:
    """Add `districts`: the features of the given types that contain the point, sorted by feature position.

    Points on borders or in holes count as outside. `bounds` only sets where the grid is fine-grained; points
    and districts beyond it are still matched exactly.
    """
    grid = Grid(bounds, _CELL_DEGREES, _CELL_DEGREES)
    row_bytes = _BYTES_PER_PIECE * size(
        "_pieces.district.feature_pos"
    ) + _BYTES_PER_EDGE * col("_edges")
    grid_index = materialize_lookup(
        _get_or_build_index(
            districts.filter(col("district_type").isin(*district_types)), grid
        ),
        row_bytes,
    ).drop("_edges")
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    # Rows without coordinates get a null join key, which matches no cell.
    cell_row = when(latitude.isNotNull() & longitude.isNotNull(), grid.row(latitude))
    in_cell = (cell_row == col(_CELL_KEYS[0])) & (
        grid.column(longitude) == col(_CELL_KEYS[1])
    )
    matches = F.filter(
        "_pieces",
        lambda piece: encloses(piece["edges"], piece["flips"], longitude, latitude),
    )
    joined = with_types(df, COORDINATE_COLUMNS).join(grid_index, in_cell, "left")
    return joined.withColumn("districts", matches["district"]).drop(
        *_CELL_KEYS, "_pieces"
    )


def _get_or_build_index(districts: DataFrame, grid: Grid) -> DataFrame:
    """Return the `_pieces_by_cell` index, cached by content hash if the session configures an index directory."""
    spark = districts.sparkSession
    if not (index_dir := spark.conf.get(INDEX_SETTING, None)):
        return _pieces_by_cell(districts, grid)
    content_hash = districts.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
    cache_key = hashlib.sha256(
        repr((__version__, grid, content_hash)).encode()
    ).hexdigest()
    index_tables = NumberedTables(Location(spark, index_dir) / cache_key)
    # Concurrent jobs building the same index each write their own copy; any completed copy is valid.
    if not index_tables.numbers():
        index_tables.write(secrets.randbits(60), _pieces_by_cell(districts, grid))
    return index_tables.read_latest()


def _pieces_by_cell(districts: DataFrame, grid: Grid) -> DataFrame:
    """Build the grid index. Each cell's `_pieces` holds the district, `edges` and `flips` of each polygon in it."""
    edges_by_row = edges(districts).withColumn(
        _CELL_KEYS[0], grid.each_row(col("south"), col("north"))
    )
    edges_by_cell = edges_by_row.select(
        *_POLYGON_ROW_KEYS,
        northward(col("edge")).alias("edge"),
        grid.each_column(col("west"), col("east")).alias(_CELL_KEYS[1]),
    )
    piece = struct(struct(*DISTRICT_COLUMNS).alias("district"), "edges", "flips")
    return (
        union_by_name([edges_by_cell, _compute_parity_flips(edges_by_row, grid)])
        .repartition(
            districts.sparkSession.sparkContext.defaultParallelism, *_CELL_KEYS
        )
        .groupBy(*_POLYGON_ROW_KEYS, _CELL_KEYS[1])
        .agg(*alias_columns(edges=collect_list("edge"), flips=collect_list("flip")))
        .groupBy(*_CELL_KEYS)
        .agg(
            sort_array(collect_list(piece)).alias("_pieces"),
            F.sum(size("edges")).alias("_edges"),
        )
    )


def _compute_parity_flips(edges_by_row: DataFrame, grid: Grid) -> DataFrame:
    """Compute, per polygon and cell, the latitudes at which the ray-casting parity flips.

    These summarize all edges east of the cell in the same grid row. A ray crosses such an edge when exactly
    one endpoint is north of the ray, so only endpoints matter. Endpoints south of the row never count, all
    those north of it are equivalent, and two equal endpoints cancel out. An endpoint therefore affects only
    the cells between its own edge and the next edge to the west that shares it.
    """
    cell_row = col(_CELL_KEYS[0])
    endpoint_row = grid.row(col("end"))
    endpoints = (
        edges_by_row.withColumn("end", explode(array("south", "north")))
        .filter(endpoint_row >= cell_row)
        .withColumn(
            "flip", when(endpoint_row == cell_row, col("end")).otherwise(math.inf)
        )
        .withColumn("own_column", grid.column(col("west")))
    )
    east_to_west = Window.partitionBy(*_POLYGON_ROW_KEYS, "flip").orderBy(
        desc("own_column")
    )
    pairs = endpoints.withColumns(
        {
            "place": row_number().over(east_to_west),
            "next": lead("own_column").over(east_to_west),
        }
    )
    cross_cell_pairs = pairs.filter(
        (col("place") % 2 == 1) & (col("next") < col("own_column"))
    )
    return cross_cell_pairs.select(
        *_POLYGON_ROW_KEYS,
        "flip",
        explode(sequence("next", col("own_column") - 1)).alias(_CELL_KEYS[1]),
    )


def _flatten_district(df: DataFrame) -> DataFrame:
    fields = {name: col("district")[name] for name in ("feature_pos", "district_name")}
    return df.withColumns(fields).drop("district", "districts")
