"""Data profiling for sales and listings: schema, missing values, categories and distributions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import associations, profiling
from porchlight.operators.cleaning import normalize_dates
from porchlight.operators.frames import union_with_source, union_by_name
from porchlight.queries.inputs import DataFolder
from porchlight.schema import LISTINGS, SOLD
from porchlight.session import run_concurrently

_CATEGORY_COLUMNS = {
    SOLD: ("property_type",),
    LISTINGS: ("property_type", "mls_status"),
    "school_districts": ("district_type",),
}


def structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's stored type, inferred type and completeness."""
    return DataFolder(spark, data_dir).per_dataset(profiling.structure_profile)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing rate. Unparseable dates count as missing; unparseable numbers do not."""
    return DataFolder(spark, data_dir).per_dataset(
        lambda df: profiling.missing_report(normalize_dates(df))
    )


def monthly_missing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each column's completeness across extracts to detect fields that a feed stops sending."""
    return DataFolder(spark, data_dir).per_dataset(profiling.missing_drift)


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find constant, empty or semantically overlapping columns that are candidates for removal."""
    return DataFolder(spark, data_dir).per_dataset(
        lambda df: profiling.redundant_columns(normalize_dates(df))
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of functional dependencies between semantically overlapping columns."""
    return DataFolder(spark, data_dir).per_dataset(associations.column_dependencies)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each property type, listing status and district type."""
    data = DataFolder(spark, data_dir)
    return union_with_source(
        {
            table: union_by_name(
                map(partial(profiling.value_distribution, data.table(table)), columns)
            )
            for table, columns in _CATEGORY_COLUMNS.items()
        }
    )
