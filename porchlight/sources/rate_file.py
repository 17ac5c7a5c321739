"""Read the downloaded weekly mortgage rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.errors import SchemaError
from porchlight.sources.tables import read_csv

RATE_COLUMNS = ("observation_date", "rate_30yr_fixed")


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of dates and rates as strings. Columns are matched by position because publishers rename them."""
    df = read_csv(spark, path).rows
    if len(df.columns) != len(RATE_COLUMNS):
        raise SchemaError(
            f"{path} must have two columns, a date and a rate, but has {df.columns}"
        )
    return df.toDF(*RATE_COLUMNS)
