"""Write a job's tables and reports to its output folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.session import run_concurrently
from porchlight.sources.files import Location
from porchlight.sources.scratch import materialize
from porchlight.sources.tables import (
    CSV,
    PARQUET,
    read_table,
    read_table_with_schema,
    write_table,
)

# A DataFrame, or a factory for one. Factories let any Spark jobs needed to build the plan run concurrently too.
TableOrFactory = DataFrame | Callable[[], DataFrame]
Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class OutputWriter:
    """Writes tables to `<folder>/<name>` and reports, always as CSV, to `<folder>/reports/<name>`.

    Writing to an existing name overwrites only that table or report.
    `stored_names` maps table columns to their names in the output files, such as those of the source feed.
    With `sets_aside`, malformed CSV records are quarantined in `<folder>/set_aside/<name>` instead of failing the job.
    With `gzip_csv`, CSV tables are compressed; reports never are.
    """

    folder: Location
    table_format: str = PARQUET
    stored_names: Mapping[str, str] = field(default_factory=dict)
    sets_aside: bool = False
    gzip_csv: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, table_format: str = PARQUET
    ) -> OutputWriter:
        return cls(Location(spark, path), table_format)

    def __truediv__(self, name: str) -> OutputWriter:
        return replace(self, folder=self.folder / name)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def setting_aside(self) -> OutputWriter:
        return replace(self, sets_aside=True)

    def set_aside_path(self, name: str) -> str | None:
        return (self.folder / "set_aside" / name).path if self.sets_aside else None

    def read_inputs(
        self, paths: Mapping[str, str | Sequence[str]], table_format: str | None = None
    ) -> Tables:
        """Read the job's input tables concurrently."""
        read_actions = {
            name: partial(
                read_table,
                self.spark,
                path,
                table_format,
                set_aside=self.set_aside_path(name),
            )
            for name, path in paths.items()
        }
        return run_concurrently(self.spark, read_actions)

    def write_table(self, name: str, table: TableOrFactory) -> DataFrame:
        """Write a table and read it back. For CSV, return a Parquet copy so that reports avoid reparsing it."""
        if self.table_format != CSV:
            return self._write(
                self.folder / name, table, self.table_format, self.stored_names
            )
        materialized_df = materialize(_resolve_table(table))
        self._write(
            self.folder / name, materialized_df, CSV, self.stored_names, self.gzip_csv
        )
        return materialized_df

    def write_report(self, name: str, report: TableOrFactory) -> DataFrame:
        """Write a report and read it back."""
        return self._write(self.folder / "reports" / name, report, CSV, {})

    def write_all(
        self,
        tables: Mapping[str, TableOrFactory] | None = None,
        reports: Mapping[str, TableOrFactory] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables and reports concurrently, and return the written DataFrames by name."""
        actions = {
            name: partial(self.write_table, name, table)
            for name, table in (tables or {}).items()
        }
        actions |= {
            name: partial(self.write_report, name, report)
            for name, report in (reports or {}).items()
        }
        return run_concurrently(self.spark, actions)

    def _write(
        self,
        target: Location,
        table: TableOrFactory,
        table_format: str,
        column_mapping: Mapping[str, str],
        gzip_csv: bool = False,
    ) -> DataFrame:
        df = _resolve_table(table)
        renamed_df = (
            df.withColumnsRenamed(dict(column_mapping)) if column_mapping else df
        )
        write_table(renamed_df, target.path, table_format, gzip_csv=gzip_csv)
        return read_table_with_schema(
            self.spark, target.path, table_format, renamed_df.schema
        ).toDF(*df.columns)


def _resolve_table(table: TableOrFactory) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()
