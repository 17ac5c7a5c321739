"""Spatial queries that join sales and listings to school district boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import districts
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import COORDINATE_COLUMNS, UNIFIED
from porchlight.sizing import materialize_if_large

_DISTRICT = ("feature_pos", "district_name")


def points_within_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each sale that has coordinates to every unified district that contains it."""
    data = DataFolder(spark, data_dir)
    return districts.points_within(data.sold(), data.districts()).select(
        *RECORD_ID, *COORDINATE_COLUMNS, *_DISTRICT
    )


def assign_listing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every listing with its unified, elementary and high school district."""
    data = DataFolder(spark, data_dir)
    labels = {
        "unified_district": UNIFIED,
        "elementary_district": "Elementary",
        "high_district": "High",
    }
    return districts.label_districts(data.listings(), data.districts(), labels).select(
        *RECORD_ID, *labels
    )


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per county that match a unified district, lack coordinates, or fall outside all districts."""
    data = DataFolder(spark, data_dir)
    return districts.district_coverage(
        districts.assign_district(data.sold(), data.districts())
    )


def nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest unified district for unmatched sale locations, to separate near misses from coverage gaps."""
    data = DataFolder(spark, data_dir)
    return districts.nearest_district(data.sold(), data.districts())
