"""Data quality queries: parse failures, quality flags, duplicates and mismatches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import outliers, profiling, quality
from porchlight.operators.cleaning import (
    CLEANING_FLAGS,
    check_consistency,
    clean_values,
    flag_coordinates,
)
from porchlight.operators.frames import union_with_source
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import COORDINATE_COLUMNS, LISTINGS, RESIDENTIAL, SOLD


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusable, future and implausibly old values in each date column."""
    data = DataFolder(spark, data_dir)
    return data.per_dataset(partial(quality.date_quality, as_of=data.period.as_of))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each date column that needed the fallback format, and those that failed to parse."""
    return DataFolder(spark, data_dir).per_dataset(quality.date_parse_audit)


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated but unparseable values in each numeric column, and report the most frequent one."""
    return DataFolder(spark, data_dir).per_dataset(quality.number_parse_audit)


def closed_before_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose close date precedes their listing date."""
    return DataFolder(spark, data_dir).per_dataset(quality.inverted_dates)


def residential_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table contains only residential records, and count the nonconforming ones."""
    check = partial(
        profiling.category_conformance, name="property_type", expected=RESIDENTIAL
    )
    return DataFolder(spark, data_dir).per_dataset(check)


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with valid coordinates, and break down the rest by failure reason."""
    return DataFolder(spark, data_dir).per_dataset(
        lambda df: quality.coordinate_quality(flag_coordinates(df))
    )


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or invalid sale coordinates by fixing obvious entry errors or imputing from the postal area."""
    repaired_df = outliers.repair_coordinates(DataFolder(spark, data_dir).sold())
    return repaired_df.select(*RECORD_ID, "repair", *COORDINATE_COLUMNS)


def duplicate_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate listing keys, distinguishing unchanged duplicates from changed records."""
    return DataFolder(spark, data_dir).per_dataset(quality.duplicate_records)


def listing_sale_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales without a listing, closed listings without a sale, and close price mismatches."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_feeds(data.listings(), data.sold())


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's outlier bounds for price per square foot using iterative three-sigma clipping."""
    return outliers.clip_price_per_sqft(DataFolder(spark, data_dir).residential_sales())
