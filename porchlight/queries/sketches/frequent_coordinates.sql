SELECT latitude, longitude, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS located_rows
FROM typed_records
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY latitude, longitude
QUALIFY 1000 * row_estimate >= located_rows
