-- The readable numbers of the profiled fields.
SELECT dataset, column_name, CASE WHEN isfinite(number) THEN number END AS number
FROM typed_records
UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    close_price, list_price, original_list_price, living_area, days_on_market, year_built, bedrooms_total,
    bathrooms_total_integer, lot_size_acres, lot_size_square_feet, association_fee, parking_total, garage_spaces
))
WHERE dataset = 'listings' OR column_name NOT IN (
    'lot_size_acres', 'lot_size_square_feet', 'association_fee', 'parking_total', 'garage_spaces'
)
