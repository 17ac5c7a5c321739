"""Input tables, reporting period and output folders for the built-in queries."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.operators.cleaning import filter_residential
from porchlight.operators.frames import union_with_source
from porchlight.schema import DATASETS, LISTINGS, SOLD
from porchlight.scope import Period
from porchlight.sources.files import Location
from porchlight.sources.output import OutputWriter
from porchlight.sources.scratch import create_scratch_folder
from porchlight.sources.tables import read_table

logger = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.porchlight.outputDir"
AS_OF_SETTING = "spark.porchlight.asOf"
_DEFAULT_AS_OF = "2026-07-31"

# Columns that identify the source record of a result row.
RECORD_ID = ("listing_key", "extract_month")


@dataclass(frozen=True)
class DataFolder:
    """A folder with one `<table>.parquet` file or folder per table."""

    spark: SparkSession
    path: str

    @property
    def period(self) -> Period:
        """The reporting period, up to the as-of date in the session config."""
        return Period(
            date.fromisoformat(self.spark.conf.get(AS_OF_SETTING, _DEFAULT_AS_OF))
        )

    def path_of(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path_of(name))

    def table_or_export(self, name: str) -> DataFrame:
        """Read the Parquet table, falling back to `<table>.csv` with string columns."""
        return read_table(self.spark, [self.path_of(name), f"{self.path}/{name}.csv"])

    def sold(self) -> DataFrame:
        return self.table(SOLD)

    def listings(self) -> DataFrame:
        return self.table(LISTINGS)

    def residential_sales(self) -> DataFrame:
        return filter_residential(self.sold())

    def residential_listings(self) -> DataFrame:
        return filter_residential(self.listings())

    def rates(self) -> DataFrame:
        return self.table("mortgage_rates")

    def districts(self) -> DataFrame:
        return self.table("school_districts")

    def extract_records(self) -> DataFrame:
        return self.table("extract_records")

    def datasets(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in DATASETS}

    def existing_datasets(self) -> dict[str, DataFrame]:
        return {
            name: self.table(name)
            for name in DATASETS
            if Location(self.spark, self.path_of(name)).exists()
        }

    def per_dataset(self, build_report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Build the same report for sales and listings, and union the results with a `dataset` column."""
        return union_with_source(
            {name: build_report(df) for name, df in self.datasets().items()}
        )

    def pooled(self, *columns: str) -> DataFrame:
        """Union the given columns of all listings and sales."""
        return self.listings().select(*columns).union(self.sold().select(*columns))

    def output(self, job: str) -> OutputWriter:
        """Return a writer for a job's persistent output on this data. Reruns overwrite its tables, reports and models."""
        warehouse_dir = self.spark.conf.get("spark.sql.warehouse.dir")
        root = self.spark.conf.get(OUTPUT_SETTING, f"{warehouse_dir}/porchlight")
        data_location = Location(self.spark, self.path)
        out = (
            OutputWriter.at(self.spark, root)
            / f"data-{hashlib.sha256(data_location.uri.encode()).hexdigest()[:12]}"
            / job
        )
        logger.info("%s writes to %s", job, out.folder.path)
        return out

    def new_state(self, job: str) -> Location:
        """Create an empty scratch folder for a job's state. It is removed when the application exits."""
        return create_scratch_folder(self.spark, job)
