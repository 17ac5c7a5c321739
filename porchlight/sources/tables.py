"""Read and write whole tables as Parquet or as CSV with a header row."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructType

from porchlight.errors import ConfigurationError
from porchlight.functions.columns import column, quoted
from porchlight.session import under_settings
from porchlight.sources.csv_tables import CsvTable
from porchlight.sources.files import Location, find_first_existing, escape_glob

logger = logging.getLogger(__name__)

PARQUET = "parquet"
CSV = "csv"

# Standard CSV, as other tools expect it. Spark's defaults would trim spaces and escape with backslashes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Gzip files are not splittable, so cap the number of records per file.
_GZIPPED_CSV = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}

# CSV writers use little memory, so a task keeps one open per partition folder and only sorts rows beyond this limit.
_OPEN_CSV_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "128"}

# Matches the entries that Spark writes to a table's folder: data files, markers and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|[^=]+=")


def read_table(
    spark: SparkSession,
    candidates: str | Sequence[str],
    table_format: str | None = None,
    schema: StructType | None = None,
    set_aside: str | None = None,
) -> DataFrame:
    """Read a table from the first candidate path that exists.

    The format defaults to CSV for `.csv` and `.csv.gz` files and folders of them, and to Parquet otherwise.
    CSV columns are strings unless `schema` is given; see `read_csv` for parsing details and `set_aside`.
    """
    resolved_path = find_first_existing(spark, candidates)
    path = escape_glob(resolved_path)
    if (table_format or _infer_format(spark, path)) == CSV:
        df = read_csv(spark, resolved_path, set_aside).rows
        return df if schema is None else _cast_to_schema(df, schema)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def read_csv(
    spark: SparkSession, candidates: str | Sequence[str], set_aside: str | None = None
) -> CsvTable:
    """Parse the first CSV file or folder that exists.

    A record with extra fields or an unclosed quote raises an error. If a `set_aside` path is given, such
    records are quarantined there in full instead, overwriting those from any previous run.
    """
    table = CsvTable.read(Location(spark, find_first_existing(spark, candidates)))
    if set_aside is None:
        table.require_whole()
        return table
    write_table(table.refused, set_aside)
    if table.refused_rows:
        logger.warning(
            "%d records of %s are set aside in %s",
            table.refused_rows,
            table.source,
            set_aside,
        )
    return table


def read_table_with_schema(
    spark: SparkSession, path: str, table_format: str, schema: StructType
) -> DataFrame:
    """Read a table written by `write_table` using its known schema, skipping schema inference."""
    options = {**_CSV_DIALECT, "multiLine": True} if table_format == CSV else {}
    return spark.read.load(escape_glob(path), table_format, schema, **options)


def write_table(
    df: DataFrame,
    path: str,
    table_format: str = PARQUET,
    partition_by: Sequence[str] = (),
    gzip_csv: bool = False,
) -> None:
    """Write a table, overwriting any existing one, optionally partitioned by the given columns.

    Raises `ConfigurationError` if the path contains anything that is not part of a table.
    With `gzip_csv`, CSV files are written as `.csv.gz`. CSV rows are not shuffled: each task writes one
    file to every partition folder that it has rows for.
    """
    unexpected_entries = [
        entry.name
        for entry in Location(df.sparkSession, path).children()
        if not _TABLE_ENTRY_PATTERN.match(entry.name)
    ]
    if unexpected_entries:
        raise ConfigurationError(
            f"{path} holds {unexpected_entries[0]}, which is no part of a table; not replacing it"
        )
    csv_options = _CSV_DIALECT | (_GZIPPED_CSV if gzip_csv else {})
    options = csv_options if table_format == CSV else {}
    is_partitioned_csv = table_format == CSV and partition_by
    with (
        under_settings(df, _OPEN_CSV_FILES)
        if is_partitioned_csv
        else nullcontext(_rebalance(df, partition_by))
    ) as output_df:
        writer = output_df.write.format(table_format).options(**options)
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        ).mode("overwrite").save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions of a Parquet table for which `df` has rows (dynamic partition overwrite)."""
    writer = _rebalance(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_by).mode("overwrite").parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under `path` is added, removed or rewritten. Reads only metadata."""
    files = _list_data_files(spark, escape_glob(find_first_existing(spark, path)))
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance into a few evenly sized files per partition. Unlike `repartition`, this splits skewed partitions."""
    return df.hint("rebalance", *map(column, partition_by)) if partition_by else df


def _infer_format(spark: SparkSession, path: str) -> str:
    if (extension := path.rpartition(".")[2]) in (PARQUET, CSV):
        return extension
    sample_file = _list_data_files(spark, path).select("path").first()
    return (
        CSV
        if sample_file and sample_file.path.endswith((".csv", ".csv.gz"))
        else PARQUET
    )


def _list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data files at or under a path. They are opened only if their `content` is selected."""
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True)


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to `schema`. The input may have no columns: an empty partitioned table writes no header."""
    get_column = column if raw_df.columns else lambda _: lit(None)
    return raw_df.select(
        *(
            get_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
