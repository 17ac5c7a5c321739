"""The repeat-sales price index of Bailey, Muth and Nourse (1963)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ln, months_between

from porchlight.functions.columns import alias_columns
from porchlight.functions.dates import month_start
from porchlight.operators.cleaning import filter_in_ranges
from porchlight.operators.frames import constant_table
from porchlight.scope import Period

# A price that more than doubled or halved indicates a rebuild or a data entry error, not market movement.
_PLAUSIBLE_FACTORS = (0.5, 2.0)


def repeat_sales_index(pairs: DataFrame, period: Period) -> DataFrame:
    """Fit a monthly price index to the log returns of `repeat_sale_pairs`.

    The earliest month in any pair is the base (100). Months not connected to it by a chain of pairs are null.
    Spark aggregates to a count and a sum per pair of months, which is all that least squares needs.
    """
    months = period.months

    def month_index(date_column: str) -> Column:
        return months_between(
            month_start(col(date_column)), lit(period.first_month)
        ).cast("int")

    indexed_pairs = pairs.select(
        "price_factor",
        *alias_columns(
            bought=month_index("first_day"), resold=month_index("second_day")
        ),
    )
    month_range = (0, len(months) - 1)
    totals = (
        filter_in_ranges(
            indexed_pairs,
            {
                "price_factor": _PLAUSIBLE_FACTORS,
                "bought": month_range,
                "resold": month_range,
            },
        )
        .filter(col("bought") != col("resold"))
        .groupBy("bought", "resold")
        .agg(F.count("*"), F.sum(ln("price_factor")))
    )
    counts, gains = np.zeros((2, len(months), len(months)))
    for bought, resold, count, gain in totals.collect():
        counts[bought, resold] = counts[resold, bought] = count
        gains[bought, resold] = gain

    log_levels = _solve_log_levels(
        counts, net_gains=gains.sum(axis=0) - gains.sum(axis=1)
    )
    rows = [
        (
            f"{month:%Y-%m}",
            int(count),
            None if np.isnan(log_level) else 100 * float(np.exp(log_level)),
        )
        for month, count, log_level in zip(months, counts.sum(axis=0), log_levels)
    ]
    return constant_table(
        pairs.sparkSession,
        rows,
        "year_month string, pair_count bigint, price_index double",
    )


def _solve_log_levels(counts: np.ndarray, net_gains: np.ndarray) -> np.ndarray:
    """Solve the normal equations for months connected to the base month, returning NaN for the rest."""
    log_levels = np.full(len(counts), np.nan)
    observed_months = np.flatnonzero(counts.any(axis=0))
    if not observed_months.size:
        return log_levels
    base_month = observed_months[0]
    connected = np.arange(len(counts)) == base_month
    for _ in observed_months:
        connected |= counts[connected].any(axis=0)
    connected[base_month], log_levels[base_month] = False, 0.0
    laplacian = np.diag(counts.sum(axis=0)) - counts
    log_levels[connected] = np.linalg.solve(
        laplacian[np.ix_(connected, connected)], net_gains[connected]
    )
    return log_levels
