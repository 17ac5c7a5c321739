"""Short-term forecasts of each county's sales and median price.

A single county's history is too short and noisy to fit on. Each metric is therefore normalized by the
county's trailing year, and a regression pooled over all counties and past months estimates the effect
of seasonality, open contracts and mortgage rate changes on the following months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    last,
    lead,
    lit,
    ln,
    nullifzero,
    try_divide,
    when,
)

from porchlight.functions.columns import alias_columns
from porchlight.functions.dates import encode_cyclical_month, year_month
from porchlight.functions.numeric import clamp
from porchlight.models.least_squares import weighted_sum
from porchlight.operators.lifecycle import open_contracts
from porchlight.operators.rates import RATE, monthly_means
from porchlight.operators.trends import summarize_county_months
from porchlight.schema import COUNTY
from porchlight.scope import Period
from porchlight.sources.scratch import materialize

# Minimal regularization to keep the fit solvable when a feature is constant.
_REG_PARAM = 1e-4

# A monthly median further than this from the county's log price level is driven by an outlier.
_MAX_PRICE_SHIFT = 0.7


def forecast_counties(
    sold: DataFrame,
    listings: DataFrame,
    weekly_rates: DataFrame,
    period: Period,
    horizon_months: int = 3,
) -> DataFrame:
    """Forecast sales and median price per county for each of the `horizon_months` after the period.

    No data dated after the period is used, so forecasts can be backtested against actuals.
    `trailing_monthly_sales` and `open_contracts` report the inputs at the forecast origin.
    """
    horizons = list(range(1, horizon_months + 1))
    backlog = col("open_contracts") / col("trailing_monthly_sales")
    shared_features = encode_cyclical_month(col("target_month")) | {
        "rate_move": coalesce("rate_move", lit(0.0))
    }
    # Open contracts mostly close within weeks, so each horizon has its own intercept and slope.
    horizon_features = {
        f"{name}_{horizon}": when(col("horizon") == horizon, value).otherwise(0.0)
        for horizon in horizons
        for name, value in (("level", lit(1.0)), ("backlog", backlog))
    }
    examples = materialize(
        _with_outcomes(
            _build_county_history(sold, listings, weekly_rates, period), horizons
        ).withColumns(shared_features | horizon_features)
    )

    sales_change = _fit_predict(
        examples,
        [*shared_features, *horizon_features],
        target=col("later_sales") / col("trailing_monthly_sales") - 1,
        weight=col("trailing_monthly_sales"),
    )
    price_shift = _fit_predict(
        examples,
        list(shared_features),
        target=clamp(
            ln("later_price") - col("ln_price_level"),
            -_MAX_PRICE_SHIFT,
            _MAX_PRICE_SHIFT,
        ),
        weight=col("later_sales"),
    )
    return examples.filter(col("month") == period.last_month).select(
        COUNTY,
        year_month(col("target_month")).alias("year_month"),
        col("horizon").alias("months_ahead"),
        (greatest(1 + sales_change, lit(0.0)) * col("trailing_monthly_sales")).alias(
            "forecast_sales"
        ),
        exp(col("ln_price_level") + price_shift).alias("forecast_median_price"),
        "trailing_monthly_sales",
        "open_contracts",
    )


def _build_county_history(
    sold: DataFrame, listings: DataFrame, weekly_rates: DataFrame, period: Period
) -> DataFrame:
    """Build monthly metrics and month-end features for each county, starting from its first sale."""
    county_months = (
        summarize_county_months(sold, period)
        .join(open_contracts(listings, sold), [COUNTY, "month"], "left")
        .withColumn("year_month", year_month(col("month")))
        .join(broadcast(monthly_means(weekly_rates)), "year_month", "left")
        .fillna(0, "open_contracts")
    )
    history_window = Window.partitionBy(COUNTY).orderBy("month")
    trailing_year = history_window.rowsBetween(-11, 0)
    sales = col("sale_count")
    ln_prices = [
        try_divide(
            F.sum(sales * ln("median_price")).over(window), F.sum(sales).over(window)
        )
        for window in (trailing_year, history_window)
    ]
    # Fall back to the full history for a county with no sales in the trailing year.
    rolling_features = {
        "trailing_monthly_sales": coalesce(
            nullifzero(avg(sales).over(trailing_year)), avg(sales).over(history_window)
        ),
        "ln_price_level": coalesce(*ln_prices),
        "rate_move": last(RATE, ignorenulls=True).over(trailing_year)
        - avg(RATE).over(trailing_year),
    }
    return county_months.withColumns(rolling_features).filter(
        col("trailing_monthly_sales") > 0
    )


def _with_outcomes(history: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return one row per county, month and `horizon` with the target month's actuals, null if not yet observed."""
    window = Window.partitionBy(COUNTY, "horizon").orderBy("month")

    def lead_by_horizon(name: str) -> Column:
        return coalesce(
            *(
                when(col("horizon") == step, lead(name, step).over(window))
                for step in horizons
            )
        )

    return history.withColumn("horizon", explode(lit(list(horizons)))).select(
        "*",
        *alias_columns(
            target_month=add_months("month", col("horizon")),
            later_sales=lead_by_horizon("sale_count"),
            later_price=lead_by_horizon("median_price"),
        ),
    )


def _fit_predict(
    examples: DataFrame, features: Sequence[str], target: Column, weight: Column
) -> Column:
    """Fit weighted least squares and return the prediction expression, or zero if there are no training rows."""
    training = examples.select(
        *features, *alias_columns(label=target, weight=weight.cast("double"))
    ).dropna()
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    model = LinearRegression(
        weightCol="weight", regParam=_REG_PARAM, solver="normal"
    ).fit(assembled)
    return model.intercept + weighted_sum(
        dict(zip(features, model.coefficients.toArray().tolist()))
    )
