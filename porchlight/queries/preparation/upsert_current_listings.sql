SELECT
    listing_key, contract_status_change_date, extract_month, mls_status, list_price, close_price,
    min(extract_month) OVER (PARTITION BY listing_key) AS first_seen
FROM typed_records
WHERE dataset = 'listings' AND listing_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_key
    ORDER BY contract_status_change_date DESC, extract_month DESC, mls_status DESC, list_price DESC,
        close_price DESC
) = 1
