WITH states AS (
    SELECT listing_key, extract_month, mls_status, list_price
    FROM typed_records
    WHERE dataset = 'listings' AND listing_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_key, extract_month
        ORDER BY contract_status_change_date DESC, mls_status DESC, list_price DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    WINDOW months AS (PARTITION BY listing_key ORDER BY extract_month)
    QUALIFY row_number() OVER months = 1
        OR mls_status IS DISTINCT FROM lag(mls_status) OVER months
        OR list_price IS DISTINCT FROM lag(list_price) OVER months
)
SELECT
    listing_key, (row_number() OVER months)::INT AS version_no, mls_status, list_price,
    extract_month AS valid_from, lead(extract_month) OVER months AS valid_to
FROM changes
WINDOW months AS (PARTITION BY listing_key ORDER BY extract_month)
