-- All sales and listings with their numbers and dates read.
SELECT * REPLACE (
    read_number(close_price) AS close_price,
    read_number(list_price) AS list_price,
    read_number(original_list_price) AS original_list_price,
    read_number(living_area) AS living_area,
    read_number(bedrooms_total) AS bedrooms_total,
    read_number(bathrooms_total_integer) AS bathrooms_total_integer,
    read_number(days_on_market) AS days_on_market,
    read_number(latitude) AS latitude,
    read_number(longitude) AS longitude,
    read_date(listing_contract_date) AS listing_contract_date,
    read_date(purchase_contract_date) AS purchase_contract_date,
    read_date(close_date) AS close_date,
    read_date(contract_status_change_date) AS contract_status_change_date
)
FROM raw_records
