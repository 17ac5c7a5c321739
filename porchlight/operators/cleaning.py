"""Filtering, type coercion and data quality flags for listing and sale records.

Cleaning flags rows and never drops them: what to exclude is the analyst's decision. Flags are never
null, because a missing value is a different problem from an invalid one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from porchlight.functions.columns import column, holds, quoted
from porchlight.functions.parsing import (
    detect_date_format,
    finite,
    parse_date,
    parse_date_pattern,
    parse_number,
)
from porchlight.operators.frames import (
    present_columns,
    require_columns,
    with_columns_once,
)
from porchlight.schema import (
    COORDINATE_COLUMNS,
    DATE_COLUMNS,
    MEASURE_COLUMNS,
    NUMBER_COLUMNS,
    RESIDENTIAL,
    TIMELINE_COLUMNS,
)
from porchlight.scope import CALIFORNIA, BoundingBox

# Suffix that the CSV readers append to the second occurrence of a header name.
REPEAT_SUFFIX = ".1"


class ValueRule(NamedTuple):
    """A validation rule that identifies invalid values in one numeric column."""

    column: str
    is_invalid: Callable[[Column], Column]


def _not_positive(value: Column) -> Column:
    return value <= 0


def _negative(value: Column) -> Column:
    return value < 0


# Rules for values that no real home can have, keyed by flag column.
VALUE_RULES = {
    "invalid_close_price_flag": ValueRule("close_price", _not_positive),
    "invalid_living_area_flag": ValueRule("living_area", _not_positive),
    "invalid_dom_flag": ValueRule("days_on_market", _negative),
    "invalid_beds_flag": ValueRule("bedrooms_total", _negative),
    "invalid_baths_flag": ValueRule("bathrooms_total_integer", _negative),
}
VALUE_FLAGS = tuple(VALUE_RULES)
TIMELINE_FLAGS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
)
COORDINATE_FLAGS = (
    "missing_coords_flag",
    "zero_coords_flag",
    "invalid_longitude_flag",
    "out_of_state_flag",
)
CONSISTENCY_FLAGS = (*TIMELINE_FLAGS, *COORDINATE_FLAGS)
CLEANING_FLAGS = (*VALUE_FLAGS, *CONSISTENCY_FLAGS)


def filter_category(df: DataFrame, name: str, value: str) -> DataFrame:
    """Keep rows where the column equals `value`. The match is case- and whitespace-sensitive; null never matches."""
    require_columns(df, [name])
    return df.filter(column(name) == value)


def filter_residential(df: DataFrame) -> DataFrame:
    """Keep homes for sale, excluding leases, land and commercial property."""
    return filter_category(df, "property_type", RESIDENTIAL)


def filter_in_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Keep rows where every given numeric column is non-null and within its inclusive range."""
    for name, (low, high) in ranges.items():
        df = df.filter(column(name).between(low, high))
    return df


def filter_positive(df: DataFrame, *names: str) -> DataFrame:
    """Keep rows where every given numeric column is greater than zero."""
    for name in names:
        df = df.filter(column(name) > 0)
    return df


def filter_in_bounds(df: DataFrame, bounds: BoundingBox = CALIFORNIA) -> DataFrame:
    """Keep rows within the market's bounding box. The coordinates must already be numeric."""
    return df.filter(bounds.contains(col("latitude"), col("longitude")))


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Drop the second occurrence of each column that is duplicated in an extract's header."""
    return df.drop(*(name for name in df.columns if name.endswith(REPEAT_SUFFIX)))


def coerce_dates(
    df: DataFrame, names: Iterable[str], date_format: str | Mapping[str, Column]
) -> DataFrame:
    """Parse string columns as dates in a single format; other values become null.

    `date_format` is a Spark datetime pattern, or maps each column to an expression that evaluates to
    `SLASH_DATE` or `DASH_DATE`.
    """

    def parse_column(name: str) -> Column:
        if isinstance(date_format, str):
            return parse_date_pattern(column(name), date_format)
        return when(
            detect_date_format(column(name)) == date_format[name],
            _cached_conversion(name, parse_date),
        )

    return with_columns_once(
        df, {name: parse_column(name) for name in present_columns(df, names)}
    )


def normalize_dates(df: DataFrame, names: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Convert columns that mix slash and dash dates to `timestamp_ntz`; unparseable values become null."""
    return _coerce_types(df, dates=present_columns(df, names))


def coerce_numbers(df: DataFrame, names: Iterable[str] = MEASURE_COLUMNS) -> DataFrame:
    """Convert columns to finite doubles; unparseable values become null."""
    return _coerce_types(df, numbers=present_columns(df, names))


def with_types(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Require the columns, and coerce those that the schema declares as dates or numbers."""
    names = list(names)
    require_columns(df, names)
    dates = [name for name in names if name in DATE_COLUMNS]
    return _coerce_types(
        df, dates, numbers=[name for name in names if name in NUMBER_COLUMNS]
    )


def select_typed(df: DataFrame, *names: str) -> DataFrame:
    """Select the columns, and coerce those that the schema declares as dates or numbers."""
    names = tuple(dict.fromkeys(names))
    require_columns(df, names)
    return with_types(df.select(*map(quoted, names)), names)


def flag_invalid_values(
    df: DataFrame, rules: Mapping[str, ValueRule] = VALUE_RULES
) -> DataFrame:
    """Coerce each rule's column to a number and add the rule's flag. Rules for missing columns are skipped."""
    available_columns = present_columns(
        df, dict.fromkeys(rule.column for rule in rules.values())
    )
    flags = {
        flag: holds(rule.is_invalid(column(rule.column)))
        for flag, rule in rules.items()
        if rule.column in available_columns
    }
    return _coerce_types(df, numbers=available_columns).withColumns(flags)


def flag_timeline(df: DataFrame) -> DataFrame:
    """Flag records whose listing, contract and close dates are out of order. Equal timestamps are valid."""
    listed_at, agreed_at, closed_at = map(col, TIMELINE_COLUMNS)
    checks = (
        listed_at > closed_at,
        agreed_at > closed_at,
        (listed_at > closed_at) | (agreed_at > closed_at) | (listed_at > agreed_at),
    )
    return with_types(df, TIMELINE_COLUMNS).withColumns(
        dict(zip(TIMELINE_FLAGS, map(holds, checks)))
    )


def flag_coordinates(df: DataFrame, bounds: BoundingBox = CALIFORNIA) -> DataFrame:
    """Flag missing, zero, eastern-hemisphere and out-of-market coordinates.

    The flags are not mutually exclusive, and a coordinate is still checked when the other is null.
    """
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    checks = (
        latitude.isNull() | longitude.isNull(),
        (latitude == 0) | (longitude == 0),
        longitude > 0,
        ~bounds.contains(latitude, longitude),
    )
    return with_types(df, COORDINATE_COLUMNS).withColumns(
        dict(zip(COORDINATE_FLAGS, map(holds, checks)))
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Coerce the date and measure columns and add the invalid-value flags."""
    return flag_invalid_values(
        with_types(df, present_columns(df, (*DATE_COLUMNS, *MEASURE_COLUMNS)))
    )


def check_consistency(df: DataFrame, bounds: BoundingBox = CALIFORNIA) -> DataFrame:
    """Add the timeline and coordinate flags; raise if a required column is missing."""
    require_columns(df, (*TIMELINE_COLUMNS, *COORDINATE_COLUMNS))
    return flag_coordinates(flag_timeline(df), bounds)


def _coerce_types(
    df: DataFrame, dates: Iterable[str] = (), numbers: Iterable[str] = ()
) -> DataFrame:
    """Parse the columns that are still strings, and cast those that an earlier step already converted."""
    dtypes = dict(df.dtypes)
    parse_exprs, cast_exprs = {}, {}
    for name in dates:
        if dtypes[name] == "string":
            parse_exprs[name] = _cached_conversion(name, parse_date)
        elif dtypes[name] != "timestamp_ntz":
            cast_exprs[name] = column(name).cast("timestamp_ntz")
    for name in numbers:
        if dtypes[name] == "string":
            parse_exprs[name] = _cached_conversion(name, parse_number)
        else:
            cast_exprs[name] = _cached_conversion(name, finite)
    return with_columns_once(
        df.withColumns(cast_exprs) if cast_exprs else df, parse_exprs
    )


@cache
def _cached_conversion(name: str, convert: Callable[[Column], Column]) -> Column:
    """Build and cache a conversion expression. Operators reuse the same few, and each takes many JVM calls to build."""
    return convert(column(name))
