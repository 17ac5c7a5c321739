WITH labels AS (
    SELECT
        latitude, longitude,
        max(district_name) FILTER (district_type = 'Unified') AS unified_district,
        max(district_name) FILTER (district_type = 'Elementary') AS elementary_district,
        max(district_name) FILTER (district_type = 'High') AS high_district
    FROM point_districts GROUP BY ALL
)
SELECT listing_key, extract_month, unified_district, elementary_district, high_district
FROM typed_records LEFT JOIN labels USING (latitude, longitude)
WHERE dataset = 'listings'
