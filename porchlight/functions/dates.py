"""Month key and duration expressions, all independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    cos,
    datediff,
    explode,
    lit,
    make_dt_interval,
    month,
    months_between,
    replace,
    sequence,
    sin,
    substring,
    transform,
    trunc,
)

from porchlight.scope import Period


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `YYYY-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def compact_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `YYYYMM`."""
    return replace(year_month(timestamp), lit("-"))


def explode_months(period: Period) -> Column:
    """Explode a period into one row per month start date."""
    return explode(month_sequence(lit(period.first_month), lit(period.last_month)))


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from `start` to `end`, inclusive. Requires `start <= end`."""
    offsets = sequence(lit(0), F.round(months_between(end, start)).cast("int"))
    return transform(offsets, lambda offset: add_months(start, offset))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days between two `timestamp_ntz` values, rounded down (e.g. -6 hours gives -1)."""
    calendar_days = datediff(end, start)
    last_day_incomplete = start + make_dt_interval(calendar_days) > end
    return (calendar_days - last_day_incomplete.cast("int")).cast("bigint")


def encode_cyclical_month(timestamp: Column) -> dict[str, Column]:
    """Encode the month as sine and cosine features so linear models treat December and January as adjacent."""
    angle = month(timestamp) * (2 * math.pi / 12)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}
