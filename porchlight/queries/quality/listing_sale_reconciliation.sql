SELECT
    listing_key,
    count(*) FILTER (dataset = 'listings') AS listing_rows,
    count(*) FILTER (dataset = 'sold') AS sold_rows,
    last(close_price ORDER BY extract_month, close_price) FILTER (dataset = 'listings' AND close_price NOT NULL)
        AS listed_close_price,
    last(close_price ORDER BY extract_month, close_price) FILTER (dataset = 'sold' AND close_price NOT NULL)
        AS sold_close_price,
    CASE
        WHEN listing_rows = 0 THEN 'sale_without_listing'
        WHEN sold_rows = 0 THEN if(bool_or(mls_status = 'Closed'), 'closed_without_sale', 'unsold')
        WHEN bool_or(mls_status = 'Closed') IS NOT TRUE THEN 'listing_not_closed'
        WHEN listed_close_price <> sold_close_price THEN 'price_differs'
        ELSE 'agreed'
    END AS outcome
FROM typed_records
WHERE listing_key IS NOT NULL
GROUP BY listing_key
