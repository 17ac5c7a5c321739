-- All sales and listings with every flag and derived measure.
SELECT
    *,
    (close_price <= 0) IS TRUE AS invalid_close_price_flag,
    (living_area <= 0) IS TRUE AS invalid_living_area_flag,
    (days_on_market < 0) IS TRUE AS invalid_dom_flag,
    (bedrooms_total < 0) IS TRUE AS invalid_beds_flag,
    (bathrooms_total_integer < 0) IS TRUE AS invalid_baths_flag,
    (listing_contract_date > close_date) IS TRUE AS listing_after_close_flag,
    (purchase_contract_date > close_date) IS TRUE AS purchase_after_close_flag,
    (listing_after_close_flag OR purchase_after_close_flag OR listing_contract_date > purchase_contract_date)
        IS TRUE AS negative_timeline_flag,
    latitude IS NULL OR longitude IS NULL AS missing_coords_flag,
    (latitude = 0 OR longitude = 0) IS TRUE AS zero_coords_flag,
    (longitude > 0) IS TRUE AS invalid_longitude_flag,
    (latitude < 32.5 OR latitude > 42 OR longitude < -124 OR longitude > -114) IS TRUE AS out_of_state_flag,
    invalid_close_price_flag OR invalid_living_area_flag OR invalid_dom_flag OR invalid_beds_flag
        OR invalid_baths_flag AS any_value_flag,
    negative_timeline_flag OR missing_coords_flag OR out_of_state_flag AS any_consistency_flag,
    NOT (missing_coords_flag OR out_of_state_flag) AS is_located,
    (original_list_price = 0) IS TRUE AS invalid_original_list_price_flag,
    close_price / nullif(original_list_price, 0) AS price_ratio,
    price_ratio AS close_to_original_list_ratio,
    CASE WHEN living_area > 0 THEN close_price / living_area END AS price_per_sqft,
    CASE WHEN close_price > 0 AND list_price > 0 THEN close_price / list_price END AS sale_to_list,
    CASE WHEN list_price > 0 AND original_list_price > 0
        THEN (list_price - original_list_price) / original_list_price * 100 END AS price_change_pct,
    strftime(close_date, '%Y%m') AS yr_mo,
    strftime(close_date, '%Y-%m') AS close_month,
    floor(date_diff('microsecond', listing_contract_date, purchase_contract_date) / 86400e6)::BIGINT
        AS listing_to_contract_days,
    floor(date_diff('microsecond', purchase_contract_date, close_date) / 86400e6)::BIGINT
        AS contract_to_close_days,
    (listing_to_contract_days < 0) IS TRUE AS invalid_listing_to_contract_flag,
    (contract_to_close_days < 0) IS TRUE AS invalid_contract_to_close_flag,
    CASE WHEN regexp_matches(unparsed_address, '^ *[0-9]')
        THEN read_name(unparsed_address) || '|' || left(postal_code, 5) END AS home,
    CASE WHEN mls_status IN ('Expired', 'Withdrawn', 'Canceled')
        THEN contract_status_change_date END AS removal_date
FROM typed_records
