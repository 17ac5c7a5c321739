"""Rounding, percentages and sample statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    get,
    lit,
    log2,
    nanvl,
    rint,
    shiftright,
    signum,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

# Offset that makes log2 of the smallest positive double greater than zero.
_EXPONENT_OFFSET = 1075


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even after scaling, matching NumPy and pandas results exactly."""
    scale = 10.0**decimals
    number = col(value) if isinstance(value, str) else value
    return rint(number * scale) / scale + 0.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimals, or null if `total` is zero."""
    return round_half_even(try_divide(part, total) * 100, 2)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to `[lower, upper]`, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def correlation(left: Column, right: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null for fewer than three pairs or a constant column."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    is_defined = (count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def array_median(values: Column) -> Column:
    """Return the median of a small array of non-null values, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower + upper) / 2


def log_bucket(value_col: str, buckets_per_doubling: int) -> Column:
    """Return a log-scale bucket id that is non-decreasing in the value. NaN is largest, matching Spark's ordering."""
    magnitude = (log2(F.abs(value_col)) + _EXPONENT_OFFSET) * buckets_per_doubling
    return coalesce(floor(nanvl(signum(value_col) * magnitude, lit(math.inf))), lit(0))
