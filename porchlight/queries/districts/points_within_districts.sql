SELECT listing_key, extract_month, latitude, longitude, feature_pos, district_name
FROM all_sales
LEFT JOIN (SELECT * FROM point_containment WHERE district_type = 'Unified') USING (latitude, longitude)
WHERE NOT missing_coords_flag
