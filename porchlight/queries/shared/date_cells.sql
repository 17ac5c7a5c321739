-- Every raw date with what it reads as.
SELECT dataset, date_column, cell, read_date(cell) AS instant
FROM raw_records
UNPIVOT INCLUDE NULLS (cell FOR date_column IN (
    listing_contract_date, purchase_contract_date, close_date, contract_status_change_date
))
