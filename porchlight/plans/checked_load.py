"""Load CSV data with an unknown schema into typed Parquet without silent data loss or corruption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from porchlight.functions.columns import each_column, alias_columns
from porchlight.operators.frames import constant_table
from porchlight.operators.inference import infer_types, cast_to_types
from porchlight.operators.quality import require_same_count
from porchlight.sources.output import OutputWriter
from porchlight.sources.tables import read_csv


def load_csv(
    candidate_paths: str | Sequence[str], name: str, writer: OutputWriter
) -> DataFrame:
    """Load a CSV file or folder into table `name`, casting each column to the first type that fits all its values.

    A record with extra fields fails the load before anything is written, unless `writer` quarantines such
    records. Integers of up to 18 digits keep full precision, and dates remain strings.

    Returns a load report with one row per `column_name`: its `inferred_type`, `loaded_rows` and `refused_rows`,
    `present_values` and `distinct_values` after casting, and `max_integer` for integer columns.
    """
    source = read_csv(writer.spark, candidate_paths, writer.set_aside_path(name))
    types = infer_types(source.rows, dates=False)
    stored = writer.write_table(name, cast_to_types(source.rows, types))
    require_same_count(f"loading {name}", source.loaded_rows, stored.count())
    report = (
        constant_table(
            writer.spark, types.items(), "column_name string, inferred_type string"
        )
        .withColumns(
            {
                metric: lit(getattr(source, metric)).cast("bigint")
                for metric in ("loaded_rows", "refused_rows")
            }
        )
        .join(broadcast(_value_counts(stored)), "column_name", "left")
        .fillna(0, ["present_values", "distinct_values"])
        .withColumn(
            "max_integer", when(col("inferred_type") == "bigint", col("max_integer"))
        )
    )
    return writer.write_report(f"{name}_columns", report)


def _value_counts(df: DataFrame) -> DataFrame:
    grouped = (
        df.select(each_column(df.columns, "CAST({} AS string)"))
        .dropna()
        .groupBy("column_name", "value")
    )
    as_integer = when(col("value").rlike(r"^-?\d+\z"), col("value").try_cast("bigint"))
    agg_exprs = alias_columns(
        present_values=F.sum("count"),
        distinct_values=count("*"),
        max_integer=F.max(as_integer),
    )
    return grouped.count().groupBy("column_name").agg(*agg_exprs)
