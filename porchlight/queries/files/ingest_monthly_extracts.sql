SELECT
    dataset, file_path, extract_month,
    CASE WHEN regexp_full_match(listing_key, '\d{1,18}') THEN listing_key::BIGINT END AS listing_key,
    county_or_parish, unparsed_address, close_price, list_price, original_list_price, close_date, latitude,
    solar_panels_yn, public_remarks
FROM extract_rows
WHERE extract_month BETWEEN '2024-01-01' AND '2026-06-01' AND surplus <= 0 AND property_type = 'Residential'
