SELECT DISTINCT listing_key, close_date, close_price FROM all_sales WHERE listing_key IS NOT NULL
