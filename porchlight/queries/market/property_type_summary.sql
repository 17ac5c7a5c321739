SELECT
    property_type, row_number() OVER (ORDER BY record_count DESC, property_type)::INT AS count_rank,
    record_count, median_close_price, median_price_per_sqft, avg_days_on_market, avg_price_ratio
FROM segment_cube
WHERE by_type AND NOT by_county AND NOT by_month
