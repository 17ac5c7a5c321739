"""Helpers for selecting, validating and combining DataFrames with dynamic schemas."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import StructType

from porchlight.errors import MissingInputError, SchemaError
from porchlight.functions.columns import alias_columns, quoted

logger = logging.getLogger(__name__)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any of `columns` that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"required columns are absent: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the requested columns that exist in `df`, logging a warning for the rest."""
    requested = list(columns)
    existing = set(df.columns)
    missing = [name for name in requested if name not in existing]
    if missing:
        logger.warning("skipping absent columns: %s", ", ".join(missing))
    return [name for name in requested if name in existing]


def select_present(
    df: DataFrame, columns: Iterable[str], required: Iterable[str] = ()
) -> DataFrame:
    """Select the requested columns that exist, raising `SchemaError` if a required column is missing."""
    require_columns(df, required)
    return df.select(*map(quoted, present_columns(df, columns)))


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    null_columns = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(null_columns) if null_columns else df


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    Spark inlines a projected expression into every downstream filter on it. Wrapping the expressions
    in a generator prevents this, while still allowing predicate pushdown on the other columns.
    """
    if not columns:
        return df
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed_df = df.select(
        *passthrough_cols, inline(array(struct(*alias_columns(**columns))))
    )
    return computed_df.select(*map(quoted, dict.fromkeys([*df.columns, *columns])))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    dfs = list(dfs)
    if not dfs:
        raise MissingInputError("there are no tables to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "dataset"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals, such as parameters or coefficients.

    Unlike `createDataFrame`, this needs no Python worker and gives the optimizer a small size estimate.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<{row_type.simpleString()}>"))
    )


def collect_extract_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct extract months, collecting at most one value per calendar month."""
    return sorted(
        row.extract_month for row in df.select("extract_month").distinct().collect()
    )
