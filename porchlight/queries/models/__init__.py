"""Models of residential sales. Predictive models are trained on earlier years and evaluated on the as-of year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.models import forecast, hedonic, living_area, price_index, submarkets
from porchlight.operators.homes import repeat_sale_pairs
from porchlight.plans.training import train_bidding, train_valuation
from porchlight.queries.inputs import RECORD_ID, DataFolder


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on size, rooms, age, mortgage rate and county, and return the coefficients."""
    data = DataFolder(spark, data_dir)
    return hedonic.hedonic_coefficients(
        data.residential_sales(), data.rates(), data.period.as_of.year
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-sales price index, which unlike a median controls for changes in the sales mix."""
    data = DataFolder(spark, data_dir)
    return price_index.repeat_sales_index(
        repeat_sale_pairs(data.residential_sales()), data.period
    )


def close_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price model, and return out-of-sample estimates for sales in the as-of year."""
    data = DataFolder(spark, data_dir)
    scored_df = train_valuation(
        data.residential_sales(),
        _get_cutoff_date(data),
        data.period,
        data.output("valuation"),
    )
    return scored_df.select(
        "listing_key", "close_date", "close_price", "estimated_price"
    )


def above_list_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a bidding model, and return each as-of year sale's probability of closing above list price."""
    data = DataFolder(spark, data_dir)
    return train_bidding(
        data.residential_sales(),
        data.rates(),
        _get_cutoff_date(data),
        data.output("bidding"),
    )


def impute_living_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every residential sale with its living area, imputing missing or invalid values."""
    data = DataFolder(spark, data_dir)
    imputed_df = living_area.impute_living_area(
        data.residential_sales(), _get_cutoff_date(data)
    )
    return imputed_df.select(
        *RECORD_ID, "known_area", "imputed", "estimated_area", "filled_area"
    )


def submarket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sales into eight submarkets by location and price level."""
    return submarkets.cluster_submarkets(
        DataFolder(spark, data_dir).residential_sales()
    )


def county_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's sales and median price for the next three months."""
    data = DataFolder(spark, data_dir)
    return forecast.forecast_counties(
        data.residential_sales(), data.residential_listings(), data.rates(), data.period
    )


def _get_cutoff_date(data: DataFolder) -> date:
    return date(data.period.as_of.year, 1, 1)
