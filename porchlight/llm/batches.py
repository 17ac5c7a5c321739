"""Helpers for applying vectorised Python functions to the Arrow batches of a DataFrame."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import porchlight
from porchlight.llm.tables import with_struct_fields
from porchlight.sources.scratch import create_scratch_folder

# Maps column names to arrays of equal length.
Columns = Mapping[str, Any]
Schema = StructType | str

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def annotate(
    df: DataFrame,
    input_col: Column,
    work: Callable[[pa.Array], Columns],
    schema: Schema,
) -> DataFrame:
    """Apply `work` to each batch of `input_col` and add the resulting columns, without a shuffle."""
    task = make_arrow_task(df.sparkSession, work, schema)

    def annotate_batch(values: pa.Array) -> pa.Array:
        return task(values).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    annotate_udf = arrow_udf(
        annotate_batch, to_struct_type(schema)
    ).asNondeterministic()
    return with_struct_fields(df, annotate_udf(input_col))


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: Schema
) -> DataFrame:
    """Apply `work` to each Arrow batch and return the resulting rows."""
    return map_partitions(df, lambda batches: map(work, batches), schema)


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: Schema,
) -> DataFrame:
    """Apply `work` to each partition's iterator of Arrow batches and return the rows it yields."""
    to_table = make_arrow_task(df.sparkSession, dict, schema)
    return df.mapInArrow(
        lambda batches: (
            batch for cols in work(batches) for batch in to_table(cols).to_batches()
        ),
        schema,
    )


def make_arrow_task(
    spark: SparkSession, work: Callable[..., Columns], schema: Schema
) -> Callable[..., pa.Table]:
    """Wrap `work` to run on the executors and return an Arrow table that matches `schema` exactly."""
    _prepare_workers(spark)
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    return (
        lambda *args: pa.table(work(*args))
        .select(arrow_schema.names)
        .cast(arrow_schema)
    )


def to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to the Python workers."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    package_dir = Path(porchlight.__file__).parent
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "library")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _initialized_contexts.add(spark.sparkContext)
