SELECT
    listing_key,
    extract_month,
    lag(extract_month) OVER months AS previous_month,
    lag(min(list_price)) OVER months AS previous_price,
    min(list_price) AS new_price,
    (new_price - previous_price) / previous_price * 100 AS change_pct
FROM typed_records
WHERE dataset = 'listings' AND property_type = 'Residential' AND listing_key IS NOT NULL AND list_price > 0
GROUP BY listing_key, extract_month
WINDOW months AS (PARTITION BY listing_key ORDER BY extract_month)
QUALIFY change_pct < -0.5
