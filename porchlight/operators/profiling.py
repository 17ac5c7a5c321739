"""Column-by-column profiles of a wide table. Each takes one scan, however many columns there are."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    locate,
    ltrim,
    map_from_arrays,
    posexplode,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from porchlight.functions.columns import (
    column,
    holds,
    alias_columns,
    quoted,
    rank_by,
    string_array_literal,
)
from porchlight.functions.numeric import percent
from porchlight.functions.parsing import parse_date, parse_number
from porchlight.operators.frames import constant_table, require_columns
from porchlight.schema import OVERLAP_GROUPS
from porchlight.sizing import repartition_for_parallelism

SPARSE_THRESHOLD_PCT = 90

# What the values of an already typed column are, whatever they look like as text.
_TYPE_CATEGORIES = (
    (BooleanType, "boolean"),
    (NumericType, "number"),
    ((DateType, TimestampType, TimestampNTZType), "date"),
)


def aggregate_per_column(
    df: DataFrame,
    names: Iterable[str],
    label: str = "column_name",
    by: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Aggregate many columns in one pass: one row for each, named in `label`, with the `row_count`.

    A measure is a SQL aggregate with `{}` for the column, such as `count_if({} < 0)`.
    """
    names = list(names)
    fields = ", ".join(f"{sql} AS {measure}" for measure, sql in measures.items())
    # Without any column, a null one still gives the result its types.
    results = ", ".join(
        f"struct({fields.replace('{}', source)})"
        for source in list(map(quoted, names)) or ["NULL"]
    )
    wide = df.groupBy(*by).agg(
        *alias_columns(row_count=F.count("*"), results=expr(f"array({results})"))
    )
    long = wide.select(*by, "row_count", posexplode("results")).filter(
        col("pos") < len(names)
    )
    return long.select(
        *by, string_array_literal(names)[col("pos")].alias(label), "row_count", "col.*"
    )


def structure_profile(df: DataFrame) -> DataFrame:
    """Per column: its position and stored type, the type that its values suggest, and how full it is."""
    # A typed column needs no inference, so only the presence of its values is passed on.
    texts = (
        quoted(name) if stored == "string" else f"nvl2({quoted(name)}, 'typed', NULL)"
        for name, stored in df.dtypes
    )
    text = col("value")
    # Comparisons send each value to one parser at most, and text that starts with a letter to none.
    digits_first = text < "A"
    date_shaped = text.contains("/") | _has_year_then_dashes(ltrim(text))
    found = (
        _unpivot(repartition_for_parallelism(_nan_to_null(df)), texts)
        .groupBy("column_no")
        .agg(
            *alias_columns(
                rows=F.count("*"),
                non_null=F.count(text),
                booleans=count_if(text.isin("True", "False")),
                numbers=F.count(parse_number(when(digits_first & ~date_shaped, text))),
                dates=F.count(parse_date(when(digits_first & date_shaped, text))),
            )
        )
    )
    present = col("non_null")
    missing = col("rows") - present
    inferred = (
        when(present == 0, "empty")
        .when(col("booleans") == present, "boolean")
        .when(col("numbers") == present, "number")
        .when(col("dates") == present, "date")
        .otherwise(coalesce("typed_kind", lit("text")))
    )
    return (
        _declared_columns(df)
        .join(broadcast(found), "column_no", "left")
        .fillna(0, ["rows", "non_null"])
        .select(
            "column_name",
            "column_no",
            "stored_type",
            inferred.alias("inferred_type"),
            "non_null",
            *alias_columns(missing_count=missing, missing_pct=percent(missing, "rows")),
        )
    )


def missing_report(
    df: DataFrame, threshold_pct: int = SPARSE_THRESHOLD_PCT
) -> DataFrame:
    """Columns ranked by their share of missing values, with a flag for those above the threshold."""
    return rank_missing(_missing_counts(df), threshold_pct)


def rank_missing(
    counts: DataFrame, threshold_pct: int = SPARSE_THRESHOLD_PCT
) -> DataFrame:
    """The `missing_report` from each `column_name`'s `missing_count` and `row_count`."""
    share = percent("missing_count", "row_count")
    return counts.select(
        "column_name",
        "missing_count",
        share.alias("missing_pct"),
        holds(share > threshold_pct).alias(f"flag_{threshold_pct}"),
        rank_by(share.desc(), "column_name").alias("missing_rank"),
    )


def top_missing_columns(report: DataFrame, count: int = 10) -> DataFrame:
    """The emptiest columns of a `missing_report`."""
    return report.filter(col("missing_rank") <= count)


def missing_drift(
    df: DataFrame, threshold_pct: int = SPARSE_THRESHOLD_PCT
) -> DataFrame:
    """Missing values per extract month and column, marking the month in which a column turns sparse."""
    earlier = Window.partitionBy("column_name").orderBy("extract_month")
    share = col("missing_count") / col("row_count") * 100
    sparse = col("missing_count") * 100 > col("row_count") * threshold_pct
    return _missing_counts(df, by=["extract_month"]).withColumns(
        {
            "missing_pct": share,
            "previous_missing_pct": lag(share).over(earlier),
            "newly_sparse": holds(sparse & ~lag(sparse).over(earlier)),
        }
    )


def value_distribution(df: DataFrame, name: str, keep_null: bool = True) -> DataFrame:
    """Count and share of each value of a category column, most frequent first."""
    require_columns(df, [name])
    return rank_categories(df.groupBy(column(name)).count(), name, keep_null)


def rank_categories(tallies: DataFrame, name: str, keep_null: bool = True) -> DataFrame:
    """The `value_distribution` from a `count` per combination of this and any other columns."""
    require_columns(tallies, [name])
    tallies = tallies if keep_null else tallies.filter(column(name).isNotNull())
    counts = tallies.groupBy(column(name).alias("category")).agg(
        F.sum("count").alias("row_count")
    )
    return counts.select(
        lit(name).alias("column_name"),
        "*",
        percent("row_count", F.sum("row_count").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        rank_by(desc("row_count"), asc_nulls_last("category")).alias("frequency_rank"),
    )


def category_conformance(df: DataFrame, name: str, expected: str) -> DataFrame:
    """Whether every value that is present equals the expected one, and how many rows do not."""
    matches = column(name) == expected
    return df.agg(
        *alias_columns(
            only_expected=count_if(~matches) == 0,
            expected_share_pct=percent(count_if(matches), F.count("*")),
            other_rows=F.count("*") - count_if(matches),
        )
    )


def redundant_columns(
    df: DataFrame, groups: Mapping[str, Sequence[str]] = OVERLAP_GROUPS
) -> DataFrame:
    """Mark columns that are empty, constant or alike in meaning to another. Nothing is dropped."""
    return mark_redundant(profile_columns(df), df.columns, groups)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, from one pass: the `row_count`, its `missing_count`, and whether it `is_constant`."""
    # Comparing the extremes of the hashes finds constants without counting distinct values.
    census = aggregate_hashes(
        _nan_to_null(df),
        keep_null=True,
        row_count=F.count("*"),
        missing_count=F.count("*") - F.count("value"),
        is_constant=F.min("value") == F.max("value"),
    )
    return census.fillna({"row_count": 0, "missing_count": 0, "is_constant": True})


def mark_redundant(
    census: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, Sequence[str]] = OVERLAP_GROUPS,
) -> DataFrame:
    """The `redundant_columns` from the `column_census` of a table with these columns."""
    members = {label: set(names) & set(columns) for label, names in groups.items()}
    group_of = {
        name: label
        for label, names in members.items()
        if len(names) > 1
        for name in names
    }
    group = try_element_at(
        map_from_arrays(
            string_array_literal(group_of), string_array_literal(group_of.values())
        ),
        "column_name",
    )
    return census.select(
        "column_name",
        (col("missing_count") == col("row_count")).alias("is_empty"),
        "is_constant",
        *alias_columns(
            overlap_group=group, needs_review=col("is_constant") | group.isNotNull()
        ),
    )


def aggregate_hashes(
    df: DataFrame, keep_null: bool = False, **aggregates: Column
) -> DataFrame:
    """Per column: aggregates of `value`, a 64-bit hash of each value. They are null if there are none."""
    hashes = _unpivot(
        df,
        (
            f"if({name} IS NULL, NULL, xxhash64({name}))"
            for name in map(quoted, df.columns)
        ),
    )
    found = (
        hashes.filter(col("value").isNotNull() | keep_null)
        .groupBy("column_no")
        .agg(*alias_columns(**aggregates))
    )
    return (
        _declared_columns(df)
        .join(broadcast(found), "column_no", "left")
        .select("column_name", *aggregates)
    )


def _unpivot(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """One row per row and SQL expression: its `column_no` from 1, and its `value`."""
    cells = df.selectExpr(
        f"posexplode(array({', '.join(expressions)})) AS (place, value)"
    )
    return cells.select((col("place") + 1).alias("column_no"), "value")


def _has_year_then_dashes(text: Column) -> Column:
    """True of every dash date and of no number, in which a dash that far in is the last one."""
    return (substring(text, 5, 1) == "-") & (locate("-", text, 6) > 0)


def _missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    names = [name for name in df.columns if name not in by]
    return aggregate_per_column(
        _nan_to_null(df), names, by=by, missing_count="count(*) - count({})"
    )


def _nan_to_null(df: DataFrame) -> DataFrame:
    floats = [name for name, stored in df.dtypes if stored in ("double", "float")]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in floats}
    )


def _declared_columns(df: DataFrame) -> DataFrame:
    rows = [
        (
            field.name,
            place,
            field.dataType.simpleString(),
            next(
                (
                    kind
                    for types, kind in _TYPE_CATEGORIES
                    if isinstance(field.dataType, types)
                ),
                None,
            ),
        )
        for place, field in enumerate(df.schema, start=1)
    ]
    return constant_table(
        df.sparkSession,
        rows,
        "column_name string, column_no int, stored_type string, typed_kind string",
    )
