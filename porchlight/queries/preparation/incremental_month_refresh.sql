SELECT
    county_or_parish, yr_mo, count(*) AS row_count, median(close_price) AS median_close_price,
    min(recency) <= 2 AS refreshed
FROM (SELECT *, dense_rank() OVER (ORDER BY extract_month DESC) AS recency FROM home_sales)
GROUP BY ALL
