"""Monthly market trends by county. Window functions run over monthly aggregates, never individual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from porchlight.functions.columns import alias_columns
from porchlight.functions.dates import explode_months, month_start, year_month
from porchlight.functions.numeric import correlation
from porchlight.operators.cleaning import filter_positive, select_typed
from porchlight.operators.quantiles import median, summarize
from porchlight.operators.rates import RATE, monthly_means
from porchlight.schema import COUNTY
from porchlight.scope import Period


def select_county_sales(
    sold: DataFrame, period: Period, *extra_columns: str
) -> DataFrame:
    """Select sales that closed in the period with a county and a positive price, and add their closing `month`."""
    sales = select_typed(
        sold.filter(col(COUNTY).isNotNull()),
        COUNTY,
        "close_date",
        "close_price",
        *extra_columns,
    )
    with_month = filter_positive(sales, "close_price").withColumn(
        "month", month_start(col("close_date"))
    )
    return with_month.filter(period.contains(col("month")))


def fill_missing_months(county_months: DataFrame, period: Period) -> DataFrame:
    """Return one row per county and `month` of the period, with null metrics for missing months."""
    metrics = struct(
        *(name for name in county_months.columns if name not in (COUNTY, "month"))
    )
    by_month = map_from_entries(collect_list(struct("month", metrics)))
    return (
        county_months.groupBy(COUNTY)
        .agg(by_month.alias("by_month"))
        .withColumn("month", explode_months(period))
        .withColumn("figures", try_element_at("by_month", "month"))
        .select(COUNTY, "month", "figures.*")
    )


def explode_trailing_windows(df: DataFrame, period: Period, months: int) -> DataFrame:
    """Replicate each row for every `month` of the period whose trailing window contains it, with its `age` in months."""
    exploded = df.withColumn("age", explode(lit(list(range(months)))))
    return exploded.withColumn("month", add_months("month", col("age"))).filter(
        period.contains(col("month"))
    )


def summarize_county_months(sold: DataFrame, period: Period) -> DataFrame:
    """Compute `sale_count` and `median_price` for each county and every month of the period."""
    measures = {"sale_count": count("*"), "median_price": median("close_price")}
    monthly_metrics = summarize(
        select_county_sales(sold, period), [COUNTY, "month"], **measures
    )
    return fill_missing_months(monthly_metrics, period).fillna(0, "sale_count")


def county_monthly_trend(sold: DataFrame, period: Period) -> DataFrame:
    """Compute monthly sales, median price, 3-month rolling median, and month-over-month and year-over-year ratios."""
    trailing_sales = explode_trailing_windows(
        select_county_sales(sold, period), period, months=3
    )
    trailing_sales = trailing_sales.withColumn(
        "own_price", when(col("age") == 0, col("close_price"))
    )
    monthly_metrics = summarize(
        trailing_sales,
        [COUNTY, "month"],
        sale_count=count("own_price"),
        median_price=median("own_price"),
        median_price_3m=median("close_price"),
    )
    window = Window.partitionBy(COUNTY).orderBy("month")
    price = col("median_price")
    return fill_missing_months(monthly_metrics, period).select(
        COUNTY,
        *alias_columns(
            year_month=year_month(col("month")),
            sale_count=coalesce("sale_count", lit(0)),
        ),
        "median_price",
        "median_price_3m",
        (price / lag(price, 1).over(window)).alias("month_factor"),
        (price / lag(price, 12).over(window)).alias("year_factor"),
    )


def rate_sensitivity(
    sold: DataFrame, weekly_rates: DataFrame, period: Period, max_lag_months: int = 3
) -> DataFrame:
    """Correlate monthly sale count and median price with the lagged mortgage rate, per county and lag."""
    lagged = summarize_county_months(sold, period).withColumn(
        "lag_months", explode(lit(list(range(max_lag_months + 1))))
    )
    lagged = lagged.withColumn(
        "year_month", year_month(add_months("month", -col("lag_months")))
    )
    return (
        lagged.join(broadcast(monthly_means(weekly_rates)), "year_month", "left")
        .groupBy(COUNTY, "lag_months")
        .agg(
            count(RATE).cast("int").alias("paired_months"),
            correlation(col("sale_count"), col(RATE)).alias("volume_correlation"),
            correlation(col("median_price"), col(RATE)).alias("price_correlation"),
        )
    )
