SELECT
    dataset, listing_key, extract_month, listing_contract_date, purchase_contract_date, close_date,
    contract_status_change_date, close_price, list_price, original_list_price, living_area, bedrooms_total,
    bathrooms_total_integer, days_on_market, invalid_close_price_flag, invalid_living_area_flag,
    invalid_dom_flag, invalid_beds_flag, invalid_baths_flag
FROM prepared_records
