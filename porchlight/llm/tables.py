"""DataFrame helpers for adding result columns to arbitrary schemas and materializing intermediate results."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, xxhash64

from porchlight.session import temporary_settings
from porchlight.sources.scratch import materialize

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CONF_LOCK = threading.Lock()
_conf_overrides: WeakKeyDictionary[SparkSession, list[ExitStack]] = WeakKeyDictionary()


def text_bytes() -> Column:
    return col("text").cast("string").cast("binary").alias("text")


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Return the row's id or, if it is null, a surrogate key of at least 2**62 hashed from its content."""
    surrogate_key = shiftrightunsigned(xxhash64(content_column), 2) + 2**62
    return coalesce(col(id_column).cast("long"), surrogate_key).alias("key")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_column = unused_column_name(df)
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `key`, and add its non-key columns."""
    temp_column = unused_column_name(df)
    packed = results.select(F.struct("*").alias(temp_column))
    joined = df.join(packed, key == col(temp_column)["key"], "left")
    return with_struct_fields(joined, col(temp_column).dropFields("key")).drop(
        temp_column
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name longer than any in `df`, so it cannot collide."""
    return "result".rjust(max(map(len, df.columns), default=0) + 1, "_")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def sampling_threshold(size: int, population: int) -> float:
    """Return a tight, high-probability upper bound on the smallest `size` of `population` uniform values."""
    return (2 * size + 50) / max(population, 1)


def bounded_sample(df: DataFrame, sample_key: Column, size: int) -> DataFrame:
    """Return the `size` rows with the smallest `uniform` keys. Prefilters so each task doesn't send `size` rows."""
    return (
        df.filter(sample_key < sampling_threshold(size, df.count()))
        .orderBy(sample_key)
        .limit(size)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files when it ends, without waiting for garbage collection.

    Contexts in different threads may exit in any order. Each reverts the latest config override, so the last
    one to exit restores the original setting.
    """
    with _CONF_LOCK:
        override = ExitStack()
        override.enter_context(temporary_settings(spark, {CLEANUP_SETTING: "true"}))
        _conf_overrides.setdefault(spark, []).append(override)
    try:
        yield
    finally:
        with _CONF_LOCK:
            _conf_overrides[spark].pop().close()
