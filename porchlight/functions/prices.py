"""Row-level price metrics computed from typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# List price changes up to and including this percentage are treated as no change.
PRICE_CHANGE_TOLERANCE_PCT = 0.5


def positive_or_null(name: str) -> Column:
    """Return the column's value if positive, otherwise null."""
    return when(col(name) > 0, col(name))


def positive_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns if both are positive, otherwise null."""
    return positive_or_null(numerator) / positive_or_null(denominator)


def sale_to_list_ratio() -> Column:
    """Return close price divided by final list price. A ratio above 1 means the home sold over asking."""
    return positive_ratio("close_price", "list_price")


def price_ratio() -> Column:
    """Return close price divided by original list price. Negative prices are allowed; a zero divisor gives null."""
    return try_divide("close_price", "original_list_price")


def price_per_sqft() -> Column:
    """Return close price per square foot if the living area is positive, otherwise null."""
    return col("close_price") / positive_or_null("living_area")


def change_pct(
    from_col: str = "original_list_price", to_col: str = "list_price"
) -> Column:
    """Return the percentage change between two prices if both are positive, otherwise null."""
    return (
        (positive_or_null(to_col) - positive_or_null(from_col))
        / positive_or_null(from_col)
        * 100
    )


def monthly_payment(
    principal: Column, annual_rate_pct: Column, term_months: int
) -> Column:
    """Return the fixed monthly payment on an amortizing loan, or null unless principal and rate are positive."""
    monthly_rate = annual_rate_pct / 1200
    payment = try_divide(
        principal * monthly_rate, 1 - F.pow(1 + monthly_rate, -term_months)
    )
    return when((principal > 0) & (annual_rate_pct > 0), payment)
