"""Path utilities for any file system Spark supports, using the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from porchlight.errors import MissingInputError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def find_first_existing(spark: SparkSession, candidates: str | Sequence[str]) -> str:
    """Return the first candidate path that exists."""
    paths = [candidates] if isinstance(candidates, str) else list(candidates)
    for path in paths:
        if Location(spark, path).exists():
            return path
    raise MissingInputError(f"input not found at {' or '.join(paths)}")


@dataclass(frozen=True)
class Location:
    """A file or directory. Used only for path operations and small metadata files, never for table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def height(self) -> int:
        """Return the maximum nesting depth of files and directories under this path."""
        levels = 0
        while self._matches("*" + "/*" * levels):
            levels += 1
        return levels

    def depth(self) -> int:
        """Return the depth of this path from the file system root."""
        return self._file_system.makeQualified(self._path).depth()

    def holds(self, other: Location) -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def children(self) -> list[Location]:
        """List directory entries sorted by name, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            self / name
            for name in sorted(
                entry.getPath().getName()
                for entry in self._file_system.listStatus(self._path)
            )
        ]

    def glob(self, pattern: str) -> list[Location]:
        """List the entries under this directory that match a glob pattern such as `*/part-*`."""
        return [
            Location(self.spark, entry.getPath().toString())
            for entry in self._matches(pattern)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a directory that is deleted on Spark application exit. Return a callback that deletes it sooner."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
        return partial(self._file_system.delete, self._path, True)

    def move_to(self, target: Location) -> None:
        """Rename within the same file system. Raise `FileExistsError` rather than overwrite an existing target."""
        if self._file_system.exists(target._path):
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def read_note(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._file_system.globStatus(
                (Location(self.spark, escape_glob(self.path)) / pattern)._path
            )
            or ()
        )

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
