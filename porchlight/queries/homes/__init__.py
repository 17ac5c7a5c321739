"""Property-level queries: entity resolution across listings, repeat sales and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import comparables, homes
from porchlight.queries.inputs import DataFolder


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of the same home, with holding period and price gain."""
    return homes.repeat_sale_pairs(DataFolder(spark, data_dir).residential_sales())


def property_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing keys by home, linking them transitively through shared addresses."""
    return homes.group_by_address(
        DataFolder(spark, data_dir).pooled(*homes.ADDRESS_COLUMNS)
    )


def fuzzy_address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing key to a home by address, tolerating typos, abbreviations and unit notation variants."""
    return homes.match_addresses(
        DataFolder(spark, data_dir).pooled(*homes.MATCH_COLUMNS)
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each residential sale's value from the price per square foot of its five nearest recent sales."""
    return comparables.comparable_sales(DataFolder(spark, data_dir).residential_sales())
