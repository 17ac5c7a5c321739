"""Strict parsing of numeric and date strings. Invalid input returns null instead of raising.

Invalid results are removed with `nullif`, which evaluates its argument once. Using `when` would re-parse
the string each time the expression is referenced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

SLASH_DATE = "slash_date"
DASH_DATE = "dash_date"

# Spark's casts also accept '12d', 'NaN', '2025-06' and time zone offsets, so validate with a regex first.
_NUMBER_CHARACTERS = r"^[ 0-9.eE+-]*+\z"
_SLASH_PATTERN = r"^ *(\d\d?)/(\d\d?)/(\d{4})((?: \d\d?:\d\d?(?::\d\d?)?)?) *\z"
_DASH_PATTERN = r"^ *\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?)? *\z"

# Exclusive bounds of the date range supported by nanosecond timestamps. Out-of-range dates, such as
# 1/1/9999, are placeholders that downstream tools cannot represent.
_MIN_TIMESTAMP_EXCLUSIVE = "TIMESTAMP_NTZ '1677-09-21 23:59:59.999999'"
_MAX_TIMESTAMP_EXCLUSIVE = "TIMESTAMP_NTZ '2262-04-12 00:00:00'"


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null and normalizing -0 to 0."""
    infinity = lit(math.inf)
    return (
        nullif(nullif(nanvl(number.try_cast("double"), infinity), infinity), -infinity)
        + 0.0
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string with an optional sign and exponent as a double."""
    return finite(when(text.rlike(_NUMBER_CHARACTERS), text))


def parse_key(text: Column) -> Column:
    """Parse an identifier of 1 to 18 digits as a bigint."""
    return when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse `M/D/YYYY [H:M[:S]]` or `YYYY-M-D [H:M:S[.ffffff]]` as `timestamp_ntz`.

    The format is detected per value, so a column may contain both formats.
    """
    slash_as_dash = regexp_replace(text, _SLASH_PATTERN, "$3-$1-$2$4")
    normalized = when(text.rlike(_DASH_PATTERN), text).when(
        text.rlike(_SLASH_PATTERN), slash_as_dash
    )
    lower_bound = expr(_MIN_TIMESTAMP_EXCLUSIVE)
    upper_bound = expr(_MAX_TIMESTAMP_EXCLUSIVE)
    clamped = least(
        greatest(normalized.try_cast("timestamp_ntz"), lower_bound), upper_bound
    )
    return nullif(nullif(clamped, lower_bound), upper_bound)


def detect_date_format(text: Column) -> Column:
    """Return the format of a date string, assuming `parse_date` accepts it."""
    return when(text.contains("/"), SLASH_DATE).otherwise(DASH_DATE)


def parse_date_pattern(text: Column, pattern: str) -> Column:
    """Parse a string as `timestamp_ntz` using a Spark datetime pattern."""
    # Parse as UTC so the value cannot fall into a DST gap in the session time zone.
    utc_timestamp = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
