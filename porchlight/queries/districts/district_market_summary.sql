SELECT
    feature_pos,
    district_name,
    count(*) AS row_count,
    count(close_price) AS record_count,
    median(close_price) AS median_close_price,
    median(price_per_sqft) AS median_price_per_sqft,
    avg(days_on_market) AS avg_days_on_market,
    avg(price_ratio) AS avg_price_ratio
FROM district_sales
WHERE property_type = 'Residential'
GROUP BY ALL
