"""Read and write GeoJSON layers of school districts.

A district table has one row per feature: `feature_pos` (unique; the lowest takes precedence where
districts overlap), `layer_file`, `crs`, `district_name`, `district_type` and `geometry_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    format_string,
    get_json_object,
    json_object_keys,
    lead,
    lit,
    posexplode,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from porchlight.errors import MissingInputError
from porchlight.functions.columns import alias_columns, rank_by
from porchlight.functions.geometry import WGS84
from porchlight.sources.files import Location, find_first_existing, escape_glob
from porchlight.sources.records import write_record_files
from porchlight.sources.scratch import materialize

# Geometry is read as a string because polygons and multipolygons nest to different depths.
_COLLECTION_SCHEMA = """
    name string,
    crs struct<properties: struct<name: string>>,
    features array<struct<id: string, properties: map<string, string>, geometry: string>>
"""

# Maps each district column to the feature property names that publishers use for it.
_PROPERTY_NAMES = {
    "district_name": ("district_name", "DistrictName"),
    "district_type": ("district_type", "DistrictType"),
}


def read_layers(spark: SparkSession, path: str, shorten_urns: bool = True) -> DataFrame:
    """Read a GeoJSON file, or all `.geojson` files under a folder, into a district table.

    `feature_pos` is the feature's id if all ids are distinct integers, and otherwise its index in
    read order. `layer_file` is the layer's declared name, falling back to the file name.
    The CRS defaults to WGS84 longitude and latitude, per the GeoJSON spec. Publishers often give
    the CRS as a URN, which is normalized to its short code unless `shorten_urns` is False.
    """
    crs = col("crs.properties.name")
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
        "pathGlobFilter": "*json",
    }
    layers = (
        spark.read.schema(_COLLECTION_SCHEMA)
        .options(**options)
        .json(escape_glob(find_first_existing(spark, path)))
    )
    if not layers.inputFiles():
        raise MissingInputError(f"no GeoJSON file found at {path}")
    features = layers.select(
        col("_metadata.file_path").alias("source"),
        coalesce("name", "_metadata.file_name").alias("layer_file"),
        coalesce(_normalize_crs(crs) if shorten_urns else crs, lit(WGS84)).alias("crs"),
        posexplode("features").alias("place", "feature"),
    )
    attributes = {
        name: coalesce(*(col("feature.properties")[key] for key in keys))
        for name, keys in _PROPERTY_NAMES.items()
    }
    features = features.withColumns(
        {
            "feature_pos": col("feature.id").try_cast("bigint"),
            "geometry_json": col("feature.geometry"),
        }
        | attributes
    )
    indexed_features = _with_unique_positions(materialize(features.drop("feature")))
    return indexed_features.select(
        "feature_pos", "layer_file", "crs", *attributes, "geometry_json"
    )


def write_layers(districts: DataFrame, folder: str) -> None:
    """Write a district table as one FeatureCollection per layer and CRS."""
    layer_keys = ("layer_file", "crs")
    ranked_districts = districts.withColumns(
        {
            "file_path": concat(sha1(to_json(struct(*layer_keys))), lit(".geojson")),
            "record_no": rank_by("feature_pos", within=layer_keys),
            "is_last": lead("feature_pos")
            .over(Window.partitionBy(*layer_keys).orderBy("feature_pos"))
            .isNull(),
        }
    )
    prefix = when(col("record_no") == 1, _collection_json_prefix()).otherwise(",")
    suffix = when(col("is_last"), "]}").otherwise("")
    records = ranked_districts.select(
        "file_path",
        "record_no",
        concat(prefix, _feature_json(), suffix).alias("record_text"),
    )
    write_record_files(records, folder)
    target = Location(districts.sparkSession, folder)
    if not target.children():
        (target / "empty.geojson").write_note(
            '{"type":"FeatureCollection","features":[]}'
        )


def _normalize_crs(name: Column) -> Column:
    """`urn:ogc:def:crs:EPSG::3857` becomes `EPSG:3857`."""
    return regexp_replace(name, r"^urn:ogc:def:crs:(\w+):[^:]*:(\w+)$", "$1:$2")


def _with_unique_positions(features: DataFrame) -> DataFrame:
    if features.select(count_distinct("feature_pos") == count("*")).first()[0]:
        return features
    cumulative_count = F.sum("count").over(Window.orderBy("source"))
    offsets = (
        features.groupBy("source")
        .count()
        .select("source", (cumulative_count - col("count")).alias("offset"))
    )
    return features.join(offsets, "source").withColumn(
        "feature_pos", col("offset") + col("place")
    )


def _collection_json_prefix() -> Column:
    crs = struct(
        *alias_columns(type=lit("name"), properties=struct(col("crs").alias("name")))
    )
    members = alias_columns(
        type=lit("FeatureCollection"),
        name=col("layer_file"),
        crs=when(col("crs").isNotNull(), crs),
    )
    return regexp_replace(to_json(struct(*members)), r"\}\z", ',"features":[')


def _feature_json() -> Column:
    # A geometry that is not a JSON object would corrupt the whole file, so write null instead.
    geometry = when(
        json_object_keys("geometry_json").isNotNull(),
        get_json_object("geometry_json", "$"),
    )
    properties = to_json(struct(*_PROPERTY_NAMES), {"ignoreNullFields": "false"})
    template = '{"type":"Feature","id":%d,"properties":%s,"geometry":%s}'
    return format_string(
        template, "feature_pos", properties, coalesce(geometry, lit("null"))
    )
