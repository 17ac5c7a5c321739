"""Store intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from porchlight.errors import ConfigurationError
from porchlight.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Raw text takes about twice as much space with Spark's default codec.
TEXT_COMPRESSION = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty scratch folder under the shared root. It is deleted when the Spark application ends."""
    folder = (
        Location(spark, _shared_root(spark))
        / f"porchlight-{purpose}-{uuid.uuid4().hex}"
    )
    cleanup = folder.make_temporary_folder()
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context, including by its concurrent actions."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    folder: Location | None = None,
) -> DataFrame:
    """Write `df` to Parquet and read it back, computing it once and truncating its lineage.

    Partition columns come last in the result, and filters on them benefit from partition pruning.
    If the result must outlive a `scratch_scope`, pass an empty scratch `folder` created before that scope.
    """
    path = (folder or create_scratch_folder(df.sparkSession, "table")).path
    df.write.mode("append").partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _single_machine_root().name


@cache
def _single_machine_root() -> tempfile.TemporaryDirectory:
    """Return the fallback shared root for local mode: a temporary folder that lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="porchlight-", ignore_cleanup_errors=True)
