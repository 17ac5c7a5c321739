WITH rows_and_contents AS (
    SELECT dataset, listing_key, extract_month, read_number(close_price) AS price,
        struct_pack(*COLUMNS(* EXCLUDE extract_month)) AS content
    FROM raw_records
    WHERE listing_key IS NOT NULL
)
SELECT
    dataset, listing_key, count(*) AS row_count, count(DISTINCT (extract_month, content)) AS distinct_rows,
    count(DISTINCT content) AS distinct_contents, count(DISTINCT price) AS distinct_close_prices,
    min(extract_month) AS first_month, max(extract_month) AS last_month
FROM rows_and_contents
GROUP BY ALL
HAVING count(*) > 1
