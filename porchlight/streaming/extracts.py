"""Ingest monthly extract files as they land."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from porchlight.errors import ConfigurationError
from porchlight.operators.extracts import Extracts, with_numeric_keys
from porchlight.operators.frames import constant_table
from porchlight.schema import DATASETS
from porchlight.scope import FIRST_EXTRACT_MONTH
from porchlight.session import run_concurrently
from porchlight.sources.extracts import STANDARD_LAYOUT, ExtractLayout
from porchlight.sources.files import Location
from porchlight.sources.records import EXTRA_GLOB_LEVELS, assemble_records, read_lines
from porchlight.sources.scratch import scratch_scope
from porchlight.streaming.job import StreamJob


@dataclass(frozen=True)
class ExtractLoader(StreamJob):
    """Appends the residential records of each new extract file, exactly once, to its dataset's table.

    The stream reads raw lines, so file headers can change without redefining the job.
    """

    first_month: date = FIRST_EXTRACT_MONTH
    layout: ExtractLayout = STANDARD_LAYOUT

    def start(self, watched_folder: str) -> StreamingQuery:
        """Start watching a folder and its subfolders. Files must arrive atomically, by rename.

        The job fails rather than miss a file: if folders become nested much deeper than they were at
        startup, it must be restarted.
        """
        if any(
            prefix.startswith(("_", "."))
            for prefix in (self.layout.sold_prefix, self.layout.listings_prefix)
        ):
            raise ConfigurationError(
                "Spark cannot read files whose names start with _ or ."
            )
        root = Location(self.folder.spark, watched_folder)
        max_depth = root.height() + EXTRA_GLOB_LEVELS

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            if root.height() > max_depth + 1:
                raise ConfigurationError(
                    f"{watched_folder} has outgrown the {max_depth} levels watched; start again"
                )
            self._load(lines, batch_id)

        lines = read_lines(self.folder.spark, watched_folder, streaming=True)
        return self._start(
            lines.filter(
                self.layout.month() >= self.first_month
            ).writeStream.foreachBatch(process_batch)
        )

    def table(self, dataset: str) -> DataFrame:
        """Return the rows loaded so far, with the merged schema of all files."""
        loaded_df = self._batches(dataset).read_all()
        return (
            constant_table(
                self.folder.spark, [], "file_path string, extract_month date"
            )
            if loaded_df is None
            else loaded_df
        )

    @scratch_scope()
    def _load(self, lines: DataFrame, batch_id: int) -> None:
        records = Extracts.of(assemble_records(lines), self.layout).classified()

        def write_dataset(dataset: str) -> None:
            self._batches(dataset).write(
                batch_id,
                with_numeric_keys(records.table(dataset, residential_only=True)),
            )

        write_actions = {
            dataset: partial(write_dataset, dataset) for dataset in DATASETS
        }
        write_actions["set_aside"] = partial(
            self._batches("set_aside").write, batch_id, records.set_aside()
        )
        run_concurrently(lines.sparkSession, write_actions)
