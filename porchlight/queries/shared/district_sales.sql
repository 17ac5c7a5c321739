-- All sales with their unified district, if any.
SELECT * FROM all_sales
LEFT JOIN (SELECT * FROM point_districts WHERE district_type = 'Unified') USING (latitude, longitude)
