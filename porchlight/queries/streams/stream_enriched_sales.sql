SELECT
    listing_key, extract_month, close_date, close_price, price_per_sqft, rate_30yr_fixed, district_name,
    any_value_flag OR any_consistency_flag AS any_flag
FROM district_sales LEFT JOIN monthly_rates ON close_month = year_month
WHERE property_type = 'Residential'
