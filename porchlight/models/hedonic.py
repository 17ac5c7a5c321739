"""Hedonic regression of sale price on size, room counts, age, mortgage rate and county."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, ln

from porchlight.models.least_squares import fit_within_groups
from porchlight.operators.cleaning import (
    filter_positive,
    filter_in_ranges,
    select_typed,
)
from porchlight.operators.frames import constant_table
from porchlight.operators.rates import RATE, attach_monthly_rate
from porchlight.schema import COUNTY
from porchlight.scope import EARLIEST_YEAR_BUILT

_ROOMS = ("bedrooms_total", "bathrooms_total_integer")
_SLOPES = ("ln_living_area", *_ROOMS, "age", RATE)


def hedonic_coefficients(
    sold: DataFrame, weekly_rates: DataFrame, year: int
) -> DataFrame:
    """Fit log price by exact least squares and return one row per `term`, with age measured as of `year`.

    There are five slopes and one intercept per county. If the design matrix is rank-deficient, for example
    when the rate is constant within every county, all coefficients are null.
    """
    sales = select_typed(
        sold, COUNTY, "close_date", "close_price", "living_area", *_ROOMS, "year_built"
    )
    valid_ranges = {"year_built": (EARLIEST_YEAR_BUILT, year)} | dict.fromkeys(
        _ROOMS, (0, math.inf)
    )
    sales = filter_in_ranges(
        filter_positive(sales, "close_price", "living_area"), valid_ranges
    )
    training = (
        attach_monthly_rate(sales, weekly_rates, "close_date")
        .dropna()
        .withColumns(
            {
                "ln_price": ln("close_price"),
                "ln_living_area": ln("living_area"),
                "age": year - col("year_built"),
            }
        )
    )
    fit = fit_within_groups(training, [COUNTY], _SLOPES, "ln_price")

    slopes = constant_table(
        sold.sparkSession,
        [(term, slope, fit.row_count) for term, slope in fit.slopes.items()],
        "term string, coefficient double, row_count bigint",
    )
    terms = slopes.union(
        fit.groups.select(concat(lit("county:"), COUNTY), "intercept", "row_count")
    )
    return (
        terms
        if fit.is_unique
        else terms.withColumn("coefficient", lit(None).cast("double"))
    )
