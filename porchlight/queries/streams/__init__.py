"""Queries that backfill the streaming jobs from the stored tables.

Historical data is replayed in two batches. Each job stops after the first and restarts for the second,
simulating a monthly schedule. Each query then returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from porchlight.functions.columns import holds, alias_columns
from porchlight.operators.cleaning import select_typed
from porchlight.operators.frames import union_with_source, add_missing_columns
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import DATASETS
from porchlight.sources.records import write_record_files
from porchlight.sources.scratch import create_scratch_folder
from porchlight.streaming.extracts import ExtractLoader
from porchlight.streaming.listings import ListingSaleMatcher, PriceCutAlerts
from porchlight.streaming.replay import ReplaySource, backfill
from porchlight.streaming.sales import (
    CountyMonthTotals,
    DistinctSales,
    TableAppender,
    enrich_sales,
)


def stream_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest extracts from a landing directory and return residential row counts and list price totals per file."""
    data = DataFolder(spark, data_dir)
    loader = ExtractLoader(data.new_state("extract-loader"))
    landing_dir = create_scratch_folder(spark, "watched").path
    records = data.extract_records()
    before_as_of_year = holds(year(loader.layout.month()) < data.period.as_of.year)
    for batch_filter in (before_as_of_year, ~before_as_of_year):
        write_record_files(records.filter(batch_filter), landing_dir)
        loader.start(landing_dir).awaitTermination()

    loaded_df = add_missing_columns(
        union_with_source({dataset: loader.table(dataset) for dataset in DATASETS}),
        ["list_price"],
    )
    aggregates = alias_columns(
        stored_rows=count("*"),
        priced_rows=count("list_price"),
        total_list_price=F.sum("list_price"),
    )
    return (
        select_typed(loaded_df, "file_path", "dataset", "list_price")
        .groupBy("file_path", "dataset")
        .agg(*aggregates)
    )


def stream_county_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales totals per county and closing month, updated for late-arriving sales."""
    data = DataFolder(spark, data_dir)
    sales = ReplaySource(data.sold().select(*CountyMonthTotals.COLUMNS))
    job = CountyMonthTotals(data.new_state("county-totals"))
    backfill(lambda: job.start(sales.stream()), sales)
    return job.table()


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales reported in the extracts."""
    data = DataFolder(spark, data_dir)
    sales = ReplaySource(data.sold().select("extract_month", *DistinctSales.COLUMNS))
    job = DistinctSales(data.new_state("distinct-sales"))
    backfill(lambda: job.start(sales.stream()), sales)
    return job.table()


def stream_listing_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to sales to compare the close price with the list price in each month a listing was active."""
    data = DataFolder(spark, data_dir)
    listings = ReplaySource(data.listings().select(*ListingSaleMatcher.LISTING_COLUMNS))
    sales = ReplaySource(data.sold().select(*ListingSaleMatcher.SALE_COLUMNS))
    job = ListingSaleMatcher(data.new_state("listing-sale-match"))
    backfill(lambda: job.start(listings.stream(), sales.stream()), listings, sales)
    return job.table()


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an extract shows a list price cut of more than 0.5%."""
    data = DataFolder(spark, data_dir)
    job = PriceCutAlerts(data.new_state("price-cut-alerts"))
    listings = ReplaySource(data.listings().select(*job.COLUMNS))
    backfill(lambda: job.start(listings.stream()), listings)
    return job.table()
