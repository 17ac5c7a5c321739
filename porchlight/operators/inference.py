"""Schema inference for untyped files and tables, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    struct,
    when,
)

from porchlight.functions.columns import column, each_column, alias_columns
from porchlight.functions.parsing import (
    DASH_DATE,
    SLASH_DATE,
    detect_date_format,
    parse_date,
    parse_number,
)
from porchlight.operators.cleaning import coerce_dates, coerce_numbers, normalize_dates
from porchlight.sizing import materialize_lookup, repartition_for_parallelism

DATE_SUFFIX = "_date"

# Ordered from narrowest to widest. Try bigint before double, which would lose precision on long keys.
_TYPES = ("boolean", "bigint", "double", "timestamp")
_COUNTS = ("present_values", *_TYPES)


def infer_types(df: DataFrame, dates: bool = True) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column. Triggers a full scan.

    Types are tried in order: empty, boolean, bigint (up to 18 digits), double, timestamp (if `dates`), string.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    is_date = lit(dates) & col("value").rlike(r"^ *\d+[/-]")
    counts_df = _count_type_matches(
        repartition_for_parallelism(df).select(each_column(string_cols)),
        ["column_name"],
        is_date,
    )
    inferred_df = counts_df.select(
        "column_name", _first_matching_type({name: col(name) for name in _COUNTS})
    )
    return dict.fromkeys(string_cols, "empty") | dict(inferred_df.collect())


def cast_to_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their inferred types."""

    def get_columns_of_type(target_type: str) -> list[str]:
        return [name for name, dtype in types.items() if dtype == target_type]

    casts = {
        name: column(name).cast(dtype)
        for dtype in ("boolean", "bigint")
        for name in get_columns_of_type(dtype)
    }
    return normalize_dates(
        coerce_numbers(df, get_columns_of_type("double")),
        get_columns_of_type("timestamp"),
    ).withColumns(casts)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column and cast it where possible."""
    return cast_to_types(df, infer_types(df))


def column_types(cells_df: DataFrame, dataset: Column) -> DataFrame:
    """Infer file-level and dataset-level types for each `file_path` and `column_name`.

    The inferred type is the first of empty, boolean, bigint, double and string that fits all values.
    Columns ending in `DATE_SUFFIX` are stored as timestamps. Their file-level type is the date format that
    parses the most values (the dash format on a tie), and only values in that format count as `stored_values`.
    """
    is_date = col("column_name").endswith(DATE_SUFFIX)
    file_counts_df = _count_type_matches(
        cells_df, ["file_path", "column_name"], is_date
    ).withColumn("dataset", dataset)
    column_window = Window.partitionBy("dataset", "column_name")
    dominant_format = when(col(SLASH_DATE) > col(DASH_DATE), SLASH_DATE).otherwise(
        DASH_DATE
    )
    dataset_type = _first_matching_type(
        {name: F.sum(name).over(column_window) for name in _COUNTS}
    )
    return file_counts_df.withColumn(
        "stored_type", when(is_date, "timestamp").otherwise(dataset_type)
    ).select(
        "dataset",
        "file_path",
        "column_name",
        when(is_date, dominant_format)
        .otherwise(_first_matching_type({n: col(n) for n in _COUNTS}))
        .alias("file_type"),
        "stored_type",
        "present_values",
        when(is_date, greatest(SLASH_DATE, DASH_DATE))
        .otherwise(col("present_values"))
        .alias("stored_values"),
        when(col("stored_type").isin("bigint", "double"), col("greatest")).alias(
            "max_number"
        ),
    )


def with_stored_types(
    df: DataFrame, types_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Cast a dataset's string columns to their `column_types`. `column_mapping` maps headers to `df` columns."""
    stored_types = dict(
        types_df.select("column_name", "stored_type").distinct().collect()
    )
    date_cols_by_file = types_df.filter(col("stored_type") == "timestamp").groupBy(
        "file_path"
    )
    formats_df = date_cols_by_file.agg(
        map_from_entries(collect_list(struct("column_name", "file_type"))).alias(
            "_date_forms"
        )
    )
    date_formats = {
        column_mapping[name]: col("_date_forms")[name]
        for name, dtype in stored_types.items()
        if dtype == "timestamp"
    }
    typed_df = coerce_dates(
        df.join(materialize_lookup(formats_df), "file_path", "left"),
        date_formats,
        date_formats,
    ).drop("_date_forms")
    return cast_to_types(
        typed_df,
        {
            column_mapping[name]: dtype
            for name, dtype in stored_types.items()
            if dtype != "timestamp"
        },
    )


def count_unparsed_dates(types_df: DataFrame) -> DataFrame:
    """Count non-null inputs and parse failures per dataset and date column, given `column_types` output."""
    unparsed_count = F.sum(col("present_values") - col("stored_values"))
    date_groups = types_df.filter(col("stored_type") == "timestamp").groupBy(
        "dataset", "column_name"
    )
    return date_groups.agg(
        *alias_columns(
            present_values=F.sum("present_values"), lost_values=unparsed_count
        )
    )


def _count_type_matches(
    cells_df: DataFrame, by: Sequence[str], is_date: Column
) -> DataFrame:
    """Count the values in each group that match each type and date format. `is_date` selects the parser."""
    text = col("value").cast("string")
    # Numbers and dates start with a space, a sign or a digit, all of which sort before letters.
    number = parse_number(when(~is_date & (text < "A"), text)).alias("number")
    date_format = when(
        is_date & parse_date(text).isNotNull(), detect_date_format(text)
    ).alias("form")
    type_checks = {
        "boolean": text.isin("True", "False"),
        "bigint": col("number").isNotNull() & text.rlike(r"^ *[+-]?\d{1,18} *\z"),
        "double": col("number").isNotNull(),
        "timestamp": col("form").isNotNull(),
        SLASH_DATE: col("form") == SLASH_DATE,
        DASH_DATE: col("form") == DASH_DATE,
    }
    counts = {
        "present_values": count(text),
        **{name: count_if(check) for name, check in type_checks.items()},
    }
    return (
        cells_df.select("*", number, date_format)
        .groupBy(*by)
        .agg(*alias_columns(**counts, greatest=F.max("number")))
    )


def _first_matching_type(counts: Mapping[str, Column]) -> Column:
    inferred_type = when(counts["present_values"] == 0, "empty")
    for dtype in _TYPES:
        inferred_type = inferred_type.when(
            counts[dtype] == counts["present_values"], dtype
        )
    return inferred_type.otherwise("string")
