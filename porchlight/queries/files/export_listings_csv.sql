SELECT
    listing_key, extract_month, read_field(property_type) AS property_type,
    read_field(county_or_parish) AS county_or_parish, read_field(unparsed_address) AS unparsed_address,
    read_field(list_price) AS list_price, read_field(listing_contract_date) AS listing_contract_date,
    CASE WHEN NOT isnan(lot_size_acres) THEN lot_size_acres END AS lot_size_acres,
    read_field(levels) AS levels, read_field(public_remarks) AS public_remarks
FROM listings
