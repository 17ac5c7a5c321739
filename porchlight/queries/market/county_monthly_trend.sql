WITH sales AS (
    SELECT county_or_parish AS county, month_start AS closed, close_price
    FROM home_sales JOIN report_months ON close_month = year_month
    WHERE county_or_parish IS NOT NULL AND close_price > 0
),
figures AS (
    SELECT
        county AS county_or_parish,
        year_month,
        count(*) FILTER (closed = month_start) AS sale_count,
        median(close_price) FILTER (closed = month_start) AS median_price,
        median(close_price) FILTER (date_diff('month', closed, month_start) BETWEEN 0 AND 2) AS median_price_3m
    FROM sales JOIN report_months ON true
    GROUP BY ALL
)
SELECT
    *,
    median_price / lag(median_price) OVER months AS month_factor,
    median_price / lag(median_price, 12) OVER months AS year_factor
FROM figures
WINDOW months AS (PARTITION BY county_or_parish ORDER BY year_month)
