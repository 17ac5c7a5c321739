"""Listing lifecycle queries: status history, active inventory and time to contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import homes, lifecycle
from porchlight.queries.inputs import DataFolder


def active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end inventory, new listings and months of supply per county."""
    data = DataFolder(spark, data_dir)
    return lifecycle.active_inventory(
        data.residential_listings(), data.residential_sales(), data.period
    )


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing's status and list price history, with validity intervals (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    return data.output("history").write_table(
        "status_history", lifecycle.status_history(data.listings())
    )


def time_to_contract_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's survival curve: the share of residential listings without an accepted offer by day."""
    data = DataFolder(spark, data_dir)
    return lifecycle.time_to_contract_curve(
        data.residential_listings(), data.period.last_day
    )


def relisting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each home's overlapping or closely spaced listing periods, and compute cumulative days on market."""
    data = DataFolder(spark, data_dir)
    periods_df = lifecycle.listing_periods(
        data.residential_listings(), data.residential_sales(), data.period.last_day
    )
    return lifecycle.merge_listing_periods(
        periods_df, homes.group_by_address(data.pooled(*homes.ADDRESS_COLUMNS))
    )
