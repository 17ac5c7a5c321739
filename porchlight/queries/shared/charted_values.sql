-- The numbers of the fields that have a histogram and a box plot.
SELECT * FROM numeric_values
WHERE column_name IN ('list_price', 'living_area', 'days_on_market', 'year_built', 'lot_size_square_feet')
    OR (dataset = 'sold' AND column_name = 'close_price')
