-- The CSV records after the headers, with some fields picked by name.
SELECT
    *,
    len(cells) - len(header_names) AS surplus,
    cells[list_position(header_names, 'listing_key')] AS listing_key,
    cells[list_position(header_names, 'property_type')] AS property_type,
    cells[list_position(header_names, 'close_price')] AS close_price,
    cells[list_position(header_names, 'list_price')] AS list_price,
    cells[list_position(header_names, 'original_list_price')] AS original_list_price,
    cells[list_position(header_names, 'living_area')] AS living_area,
    cells[list_position(header_names, 'bedrooms_total')] AS bedrooms_total,
    cells[list_position(header_names, 'bathrooms_total_integer')] AS bathrooms_total_integer,
    cells[list_position(header_names, 'days_on_market')] AS days_on_market,
    cells[list_position(header_names, 'latitude')] AS latitude,
    cells[list_position(header_names, 'longitude')] AS longitude,
    cells[list_position(header_names, 'listing_contract_date')] AS listing_contract_date,
    cells[list_position(header_names, 'purchase_contract_date')] AS purchase_contract_date,
    cells[list_position(header_names, 'close_date')] AS close_date,
    cells[list_position(header_names, 'county_or_parish')] AS county_or_parish,
    cells[list_position(header_names, 'unparsed_address')] AS unparsed_address,
    cells[list_position(header_names, 'solar_panels_yn')] AS solar_panels_yn,
    cells[list_position(header_names, 'public_remarks')] AS public_remarks
FROM extract_fields
WHERE NOT is_header
