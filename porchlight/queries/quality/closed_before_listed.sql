SELECT
    dataset,
    count(close_date - listing_contract_date) AS dated_rows,
    count(*) FILTER (close_date < listing_contract_date) AS inverted_rows
FROM typed_records
GROUP BY ALL
