"""Data quality reports: parse failures, flag counts, duplicates and feed reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    struct,
    trim,
    when,
)

from porchlight.errors import RowCountError
from porchlight.functions.columns import (
    any_of,
    column,
    each_column,
    holds,
    alias_columns,
    quoted,
    string_array_literal,
)
from porchlight.functions.numeric import percent
from porchlight.functions.parsing import (
    DASH_DATE,
    SLASH_DATE,
    detect_date_format,
    parse_date,
    parse_number,
)
from porchlight.operators.cleaning import (
    COORDINATE_FLAGS,
    normalize_dates,
    select_typed,
    with_types,
)
from porchlight.operators.frames import (
    constant_table,
    present_columns,
    select_present,
    union_with_source,
    union_by_name,
)
from porchlight.operators.profiling import aggregate_per_column
from porchlight.schema import DATE_COLUMNS, LISTINGS, NUMBER_TEXT_COLUMNS, SOLD

# No valid record in a current extract predates this.
_EARLIEST_PLAUSIBLE_DATE = date(2000, 1, 1)

# Maps each coordinate quality metric to the flag column it counts.
_COORDINATE_ISSUE_FLAGS = {
    "Missing coordinates": "missing_coords_flag",
    "Zero coordinates": "zero_coords_flag",
    "Invalid longitude (positive)": "invalid_longitude_flag",
    "Out of California bounds": "out_of_state_flag",
}


def date_quality(
    df: DataFrame, as_of: date, names: Iterable[str] = DATE_COLUMNS
) -> DataFrame:
    """Count the values in each date column that are null after parsing, after the start of `as_of`, or before 2000."""
    dates_df = select_present(df, names)
    counts = aggregate_per_column(
        normalize_dates(dates_df, dates_df.columns),
        dates_df.columns,
        label="date_column",
        unparsed_rows="count_if({} IS NULL)",
        future_rows=f"count_if({{}} > DATE '{as_of}')",
        before_2000_rows=f"count_if({{}} < DATE '{_EARLIEST_PLAUSIBLE_DATE}')",
    )
    return counts.drop("row_count")


def inverted_dates(
    df: DataFrame, earlier: str = "listing_contract_date", later: str = "close_date"
) -> DataFrame:
    """Count the records that have both dates, and those where `later` precedes `earlier`."""
    is_inverted = column(later) < column(earlier)
    return normalize_dates(select_typed(df, earlier, later), [earlier, later]).agg(
        *alias_columns(
            dated_rows=count(is_inverted), inverted_rows=count_if(is_inverted)
        )
    )


def date_parse_audit(df: DataFrame, names: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Count the values in each raw date column that parse in slash format, fall back to dash format, or fail."""
    return build_date_audit(count_parse_outcomes(df, dates=names))


def number_parse_audit(
    df: DataFrame, names: Iterable[str] = NUMBER_TEXT_COLUMNS
) -> DataFrame:
    """Count null, valid and invalid values in each raw numeric column, and report the most frequent invalid one."""
    return build_number_audit(count_parse_outcomes(df, numbers=names))


def count_parse_outcomes(
    df: DataFrame, dates: Iterable[str] = (), numbers: Iterable[str] = ()
) -> DataFrame:
    """Count values by column, parse `outcome` and invalid numeric value, in a single pass for both audits."""
    dates = present_columns(df, dates)
    names = [*dates, *present_columns(df, numbers)]
    text = col("value")
    is_date = array_contains(string_array_literal(dates), col("column_name"))
    date_outcome = (
        when(parse_date(text).isNotNull(), detect_date_format(text))
        .when(trim(text) == "", "blank")
        .otherwise("lost")
    )
    number_outcome = when(parse_number(text).isNotNull(), "number").otherwise(
        "offender"
    )
    outcome = (
        when(text.isNull(), "null")
        .when(is_date, date_outcome)
        .otherwise(number_outcome)
    )
    unpivoted = df.select(each_column(names, "string({})")).withColumn(
        "outcome", outcome
    )
    grouped = unpivoted.groupBy(
        "column_name",
        "outcome",
        when(col("outcome") == "offender", text).alias("offender"),
    )
    # Placeholder rows with a null count keep every column in the audits when the input is empty.
    placeholders = constant_table(df.sparkSession, zip(names), "column_name string")
    return union_by_name([grouped.count(), placeholders]).withColumn("is_date", is_date)


def build_date_audit(outcome_counts: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(
        null_before=_count_outcomes("null"),
        first_form=_count_outcomes(SLASH_DATE),
        retried=_count_outcomes(DASH_DATE, "lost"),
        recovered=_count_outcomes(DASH_DATE),
        still_null=_count_outcomes("lost"),
        nulls_introduced=_count_outcomes("blank", "lost"),
    )
    return (
        outcome_counts.filter("is_date")
        .groupBy(col("column_name").alias("date_column"))
        .agg(*agg_exprs)
    )


def build_number_audit(outcome_counts: DataFrame) -> DataFrame:
    invalid_value = col("offender")
    agg_exprs = alias_columns(
        null_before=_count_outcomes("null"),
        readable=_count_outcomes("number"),
        unreadable=_count_outcomes("offender"),
        commonest_unreadable=F.min(
            when(invalid_value.isNotNull(), struct(-col("count"), invalid_value))
        )["offender"],
    )
    return outcome_counts.filter(~col("is_date")).groupBy("column_name").agg(*agg_exprs)


def flag_summary(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Return the count and percentage of rows with each flag set."""
    counts = aggregate_per_column(
        df, flags, label="flag_name", flagged_rows="count_if(boolean({}))"
    )
    return counts.select(
        "flag_name",
        "flagged_rows",
        percent("flagged_rows", "row_count").alias("flagged_pct"),
    )


def coordinate_quality(flagged_df: DataFrame) -> DataFrame:
    """Count the rows with valid coordinates and with each issue. The input must have the coordinate flags."""
    conditions = {
        "Total records": lit(True),
        "Valid coordinates": ~any_of(COORDINATE_FLAGS),
        **{metric: col(flag) for metric, flag in _COORDINATE_ISSUE_FLAGS.items()},
    }
    return flag_summary(
        flagged_df.select(*alias_columns(**conditions)), conditions
    ).toDF("metric", "row_count", "share_pct")


def reconcile_counts(steps: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and number of rows removed for each pipeline step."""
    counts = union_by_name(
        df.agg(
            *alias_columns(step_no=lit(step_no), step=lit(step), row_count=count("*")),
            lit(len(df.columns)).alias("column_count"),
        )
        for step_no, (step, df) in enumerate(steps.items(), start=1)
    )
    previous_count = lag("row_count").over(Window.orderBy("step_no"))
    return counts.withColumn("rows_removed", previous_count - col("row_count"))


def require_same_count(step: str, rows_in: int, rows_out: int) -> None:
    """Raise `RowCountError` if a step changed the row count."""
    if rows_in != rows_out:
        raise RowCountError(
            f"{step} changed the row count from {rows_in:,} to {rows_out:,}"
        )


def duplicate_records(df: DataFrame) -> DataFrame:
    """Return total and distinct row counts and the extract month range for each duplicated listing key."""
    hashed = df.filter(col("listing_key").isNotNull()).select(
        "listing_key",
        "close_price",
        "extract_month",
        *_content_digest(df.drop("extract_month")),
    )
    per_extract = with_types(hashed, ["close_price"]).groupBy(*hashed.columns).count()
    per_content = per_extract.groupBy(
        *(name for name in hashed.columns if name != "extract_month")
    ).agg(
        *alias_columns(
            rows=F.sum("count"),
            months=count("*"),
            first=F.min("extract_month"),
            last=F.max("extract_month"),
        )
    )
    agg_exprs = alias_columns(
        row_count=F.sum("rows"),
        distinct_rows=F.sum("months"),
        distinct_contents=count("*"),
        distinct_close_prices=count_distinct("close_price"),
        first_month=F.min("first"),
        last_month=F.max("last"),
    )
    return (
        per_content.groupBy("listing_key").agg(*agg_exprs).filter(col("row_count") > 1)
    )


def reconcile_feeds(listings: DataFrame, sold: DataFrame) -> DataFrame:
    """Compare sale status and close price between the listings and sold feeds for each listing key."""
    common_columns = ("listing_key", "extract_month", "close_price")
    combined = union_with_source(
        {
            LISTINGS: select_typed(listings, *common_columns, "mls_status"),
            SOLD: select_typed(sold, *common_columns),
        }
    )
    is_listing = col("dataset") == LISTINGS

    def latest_price(in_feed: Column) -> Column:
        has_price = in_feed & col("close_price").isNotNull()
        return F.max(when(has_price, struct("extract_month", "close_price")))[
            "close_price"
        ]

    is_closed = col("closed")
    no_sale = col("sold_rows") == 0
    outcome = (
        when(col("listing_rows") == 0, "sale_without_listing")
        .when(no_sale & is_closed, "closed_without_sale")
        .when(no_sale, "unsold")
        .when(~is_closed, "listing_not_closed")
        .when(col("listed_close_price") != col("sold_close_price"), "price_differs")
        .otherwise("agreed")
    )
    agg_exprs = alias_columns(
        listing_rows=count_if(is_listing),
        sold_rows=count_if(~is_listing),
        listed_close_price=latest_price(is_listing),
        sold_close_price=latest_price(~is_listing),
        closed=bool_or(holds(col("mls_status") == "Closed")),
    )
    per_key = (
        combined.filter(col("listing_key").isNotNull())
        .groupBy("listing_key")
        .agg(*agg_exprs)
    )
    return per_key.withColumn("outcome", outcome).drop("closed")


def _content_digest(df: DataFrame) -> list[Column]:
    """Return two 64-bit row hashes with different seeds, used to avoid shuffling wide rows."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_args = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in df.columns
    )
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(f"digest_{seed}")
        for seed in (1, 2)
    ]


def _count_outcomes(*outcomes: str) -> Column:
    return F.sum(when(col("outcome").isin(*outcomes), col("count")).otherwise(0))
