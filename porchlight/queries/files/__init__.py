"""File-based queries. The stored tables are first exported back to their source file formats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from porchlight.operators.cleaning import CLEANING_FLAGS
from porchlight.operators.extracts import Extracts, header_check, load_manifest
from porchlight.operators.frames import union_with_source, add_missing_columns
from porchlight.plans.ingest import (
    ingest,
    ingest_with_inferred_schema,
    load_without_repeated_columns,
    quarantine_records,
)
from porchlight.plans.market_report import InputFiles, run_market_report
from porchlight.queries.inputs import RECORD_ID, DataFolder
from porchlight.schema import COUNTY, DATASETS, LISTINGS
from porchlight.session import run_concurrently
from porchlight.sources.extracts import read_extracts
from porchlight.sources.layers import read_layers, write_layers
from porchlight.sources.rate_file import RATE_COLUMNS, read_rate_series
from porchlight.sources.records import as_csv_records, write_record_files
from porchlight.sources.scratch import create_scratch_folder
from porchlight.sources.tables import CSV, read_table, write_table


def ingest_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the residential records from all monthly extract files, aligning columns by header name."""
    data = DataFolder(spark, data_dir)
    combined_df = union_with_source(
        ingest(_write_extract_files(data), data.period, data.output("ingest"))
    )
    columns = (
        "listing_key",
        COUNTY,
        "unparsed_address",
        "close_price",
        "list_price",
        "original_list_price",
        "close_date",
        "latitude",
        "solar_panels_yn",
        "public_remarks",
    )
    selected_df = add_missing_columns(combined_df, columns).select(
        "dataset", "file_path", "extract_month", *columns
    )
    return selected_df.withColumn(
        "listing_key", selected_df["listing_key"].cast("bigint")
    )


def load_extracts_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extract records with schema inference, and return the inferred type for each file and column."""
    data = DataFolder(spark, data_dir)
    return ingest_with_inferred_schema(
        _write_extract_files(data), data.period, data.output("ingest-inferred")
    )


def extract_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files loaded for each expected month and how many rows the residential filter removed."""
    data = DataFolder(spark, data_dir)
    extracts = Extracts.of(
        read_extracts(spark, _write_extract_files(data), data.period)
    )
    return load_manifest(extracts.classified().file_counts(), data.period)


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the declared columns to detect schema drift before loading."""
    return header_check(DataFolder(spark, data_dir).extract_records())


def drop_repeated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings without duplicate columns, and report how often a dropped copy held a conflicting value."""
    data = DataFolder(spark, data_dir)
    records_df = read_extracts(spark, _write_extract_files(data), datasets=[LISTINGS])
    return load_without_repeated_columns(
        Extracts.of(records_df), data.output("listings")
    )


def quarantine_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that violate the declared schema, each with its first validation error."""
    data = DataFolder(spark, data_dir)
    return quarantine_records(
        Extracts.of(data.extract_records()), data.output("quarantine")
    ).drop("record_text")


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export listings as CSV partitioned by month, overwrite the export, and read it back as a consumer would.

    Consumers prefer a revised export and fall back to the regular one.
    """
    data = DataFolder(spark, data_dir)
    listings_df = data.listings()
    folder = data.output("export").folder
    revised_path = (folder / "listings_revised").path
    regular_path = (folder / "listings").path
    for _ in range(2):
        write_table(listings_df, regular_path, CSV, partition_by=["extract_month"])
    return read_table(
        spark, [revised_path, regular_path], CSV, listings_df.schema
    ).select(
        *RECORD_ID,
        "property_type",
        COUNTY,
        "unparsed_address",
        "list_price",
        "listing_contract_date",
        "lot_size_acres",
        "levels",
        "public_remarks",
    )


def files_to_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from source files, and return the report on the top counties by sales volume."""
    data = DataFolder(spark, data_dir)
    writers = {
        "extracts": _write_extract_files,
        "rates": _write_rate_file,
        "districts": _write_layer_files,
    }
    files = InputFiles(
        **run_concurrently(
            spark, {name: partial(writer, data) for name, writer in writers.items()}
        )
    )
    return run_market_report(files, data.period, data.output("market-report"))


def _write_extract_files(data: DataFolder) -> str:
    folder = create_scratch_folder(data.spark, "extracts").path
    write_record_files(data.extract_records(), folder)
    return folder


def _write_rate_file(data: DataFolder) -> str:
    path = (create_scratch_folder(data.spark, "rates") / "weekly_rates.csv").path
    write_table(data.rates().select(*RATE_COLUMNS).toDF("week", "percent"), path, CSV)
    return path


def _write_layer_files(data: DataFolder) -> str:
    folder = create_scratch_folder(data.spark, "layers").path
    write_layers(data.districts(), folder)
    return folder
