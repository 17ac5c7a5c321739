"""Store tables that change over time as numbered, write-once Parquet folders.

A folder is committed only once it has a success marker. Partial writes from an interrupted job are
therefore invisible to readers, and the job is safe to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from porchlight.sources.files import Location, escape_glob
from porchlight.sources.tables import PARQUET, read_table_with_schema, write_table

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class NumberedTables:
    """A sequence of numbered table versions, holding either full snapshots or incremental batches.

    Nothing is ever deleted; expiring old versions is left to the storage retention policy.
    """

    folder: Location

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        versions = (
            int(entry.name) for entry in self.folder.children() if entry.name.isdigit()
        )
        return [version for version in versions if self.has(version)]

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return (self._entry(version) / _SUCCESS_MARKER).exists()

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write a version and read it back. The write is skipped if it is already committed, as on a replay."""
        version_folder = self._entry(version)
        if not self.has(version):
            write_table(df, version_folder.path)
            # Some clusters disable Spark's own success marker.
            if not self.has(version):
                (version_folder / _SUCCESS_MARKER).write_note("")
        return read_table_with_schema(
            self.folder.spark, version_folder.path, PARQUET, df.schema
        )

    def write_next(self, df: DataFrame) -> None:
        """Write `df` as the version after the latest committed one."""
        self.write(max(self.numbers(), default=-1) + 1, df)

    def read_latest(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        return self._read(self.numbers()[-1:])

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """Read all committed versions, or only those earlier than `before`, merging their schemas."""
        return self._read(
            [
                version
                for version in self.numbers()
                if before is None or version < before
            ]
        )

    def _read(self, versions: list[int]) -> DataFrame | None:
        paths = [escape_glob(self._entry(version).path) for version in versions]
        return (
            self.folder.spark.read.parquet(*paths, mergeSchema=len(paths) > 1)
            if paths
            else None
        )

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:09d}"
