SELECT
    grouping(property_type) = 0 AS by_type,
    grouping(county_or_parish) = 0 AS by_county,
    grouping(yr_mo) = 0 AS by_month,
    property_type,
    county_or_parish,
    yr_mo,
    count(*) AS row_count,
    count(close_price) AS record_count,
    median(close_price) AS median_close_price,
    median(price_per_sqft) AS median_price_per_sqft,
    avg(days_on_market) AS avg_days_on_market,
    avg(price_ratio) AS avg_price_ratio
FROM all_sales
GROUP BY CUBE (property_type, county_or_parish, yr_mo)
HAVING count(*) > 0
