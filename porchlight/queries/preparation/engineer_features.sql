SELECT
    listing_key, extract_month, invalid_original_list_price_flag, price_ratio, close_to_original_list_ratio,
    price_per_sqft, days_on_market, yr_mo, listing_to_contract_days, invalid_listing_to_contract_flag,
    contract_to_close_days, invalid_contract_to_close_flag, district_name
FROM district_sales
