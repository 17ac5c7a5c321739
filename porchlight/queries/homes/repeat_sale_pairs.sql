WITH sales AS (
    SELECT * FROM home_sales
    WHERE home IS NOT NULL AND listing_key IS NOT NULL AND close_date IS NOT NULL AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY listing_key ORDER BY extract_month DESC, close_date DESC, close_price DESC, home DESC
    ) = 1
)
SELECT
    listing_key AS second_key,
    lag(listing_key) OVER resales AS first_key,
    home,
    lag(close_date::DATE) OVER resales AS first_day,
    close_date::DATE AS second_day,
    (second_day - first_day)::INT AS days_held,
    close_price / lag(close_price) OVER resales AS price_factor
FROM sales
WINDOW resales AS (PARTITION BY home ORDER BY close_date, listing_key)
QUALIFY first_key IS NOT NULL
