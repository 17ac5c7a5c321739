"""Approximate statistics for datasets where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import sketches
from porchlight.queries.inputs import DataFolder
from porchlight.schema import COORDINATE_COLUMNS


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price ratio percentiles for residential sales in each county."""
    return sketches.ratio_percentiles(DataFolder(spark, data_dir).residential_sales())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help identify constant, categorical and key columns."""
    return DataFolder(spark, data_dir).per_dataset(sketches.column_cardinality)


def approx_trailing_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 12-month median price and distinct sales per county from persisted monthly sketches."""
    data = DataFolder(spark, data_dir)
    sketches_df = sketches.monthly_sketches(data.residential_sales(), data.period)
    return sketches.trailing_summary(
        data.output("sketches").write_table("monthly_sketches", sketches_df),
        data.period,
    )


def frequent_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by at least 0.1% of geocoded records, such as geocoder defaults."""
    return sketches.frequent_coordinates(
        DataFolder(spark, data_dir).pooled(*COORDINATE_COLUMNS)
    )
