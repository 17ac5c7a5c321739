"""Market metrics: prices, time on market, bidding pressure, trends and mortgage rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators import revisions, trends
from porchlight.operators.frames import union_with_source
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import COUNTY, LISTINGS, SOLD


def county_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's monthly sales and median price, smoothed and compared with earlier months."""
    data = DataFolder(spark, data_dir)
    return trends.county_monthly_trend(data.residential_sales(), data.period)


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each county's sales and prices to same-month and lagged mortgage rates."""
    data = DataFolder(spark, data_dir)
    return trends.rate_sensitivity(data.residential_sales(), data.rates(), data.period)


def market_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's monthly sales and median price as restated by each extract."""
    return revisions.figure_revisions(DataFolder(spark, data_dir).sold())
