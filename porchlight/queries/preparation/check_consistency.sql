SELECT
    dataset, listing_key, extract_month, latitude, longitude, listing_after_close_flag,
    purchase_after_close_flag, negative_timeline_flag, missing_coords_flag, zero_coords_flag,
    invalid_longitude_flag, out_of_state_flag
FROM prepared_records
