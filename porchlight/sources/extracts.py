"""Discover monthly extract files in a directory and read their records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, substring_index, when

from porchlight.schema import DATASETS, LISTINGS, SOLD
from porchlight.scope import Period
from porchlight.sources.files import escape_glob
from porchlight.sources.records import (
    assemble_records,
    read_lines,
    validate_files_listed,
)


@dataclass(frozen=True)
class ExtractLayout:
    """A feed's naming conventions. Files are named `<prefix>YYYYMM.csv` and can be in any directory.

    With `camel_case`, header names such as `ClosePrice` are read as `close_price`.
    Methods that return a Column derive it from the `file_path` column.
    """

    sold_prefix: str = "Sold"
    listings_prefix: str = "Listing"
    camel_case: bool = False

    def name_pattern(self) -> str:
        """Return a glob pattern that matches extract file names."""
        return f"{{{escape_glob(self.sold_prefix)},{escape_glob(self.listings_prefix)}}}{'[0-9]' * 6}.csv"

    def dataset(self) -> Column:
        """Infer the dataset from the file name prefix."""
        return when(_file_name().startswith(self.sold_prefix), SOLD).otherwise(LISTINGS)

    def month(self) -> Column:
        """Return the first day of the file's month, or null for non-matching names such as `Sold202505_old.csv`."""
        pattern = rf"^(?:\Q{self.sold_prefix}\E|\Q{self.listings_prefix}\E)(\d{{4}})(\d\d)\.csv\z"
        first_day = regexp_replace(_file_name(), pattern, "$1-$2-01").try_cast("date")
        return when(_file_name().rlike(pattern), first_day)


STANDARD_LAYOUT = ExtractLayout()


def read_extracts(
    spark: SparkSession,
    input_dir: str,
    period: Period | None = None,
    layout: ExtractLayout = STANDARD_LAYOUT,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Read extract records for the given datasets and period (all months by default). Other files are not opened.

    Raises an error if a file matches the extract naming pattern but cannot be read.
    """
    in_period = (
        period.contains(layout.month()) if period else layout.month().isNotNull()
    )
    file_filter = in_period & layout.dataset().isin(*datasets)
    lines = read_lines(spark, input_dir)
    validate_files_listed(lines, input_dir, layout.name_pattern())
    return assemble_records(lines.filter(file_filter))


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)
