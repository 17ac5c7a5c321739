SELECT
    county_or_parish,
    close_month AS year_month,
    count(*) AS sale_count,
    sum(close_price) AS total_price,
    avg(close_price) AS mean_price,
    count(*) FILTER (list_price > 0 AND close_price > list_price) AS above_list_count,
    count(*) FILTER (strftime(extract_month, '%Y-%m') > close_month) AS late_count
FROM home_sales
WHERE close_date IS NOT NULL AND close_price > 0
GROUP BY ALL
