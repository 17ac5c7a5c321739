WITH centres AS (
    SELECT left(postal_code, 5) AS area, median(latitude) AS north, median(longitude) AS east
    FROM all_sales WHERE is_located GROUP BY ALL
),
repairs AS (
    SELECT *,
        CASE
            WHEN latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN 114 AND 124 THEN 'sign'
            WHEN longitude BETWEEN 32.5 AND 42 AND latitude BETWEEN -124 AND -114 THEN 'swap'
            WHEN area IS NOT NULL THEN 'postal_median'
            ELSE 'none'
        END AS repair
    FROM all_sales LEFT JOIN centres ON area = left(postal_code, 5)
    WHERE NOT is_located
)
SELECT
    listing_key, extract_month, repair,
    CASE repair WHEN 'sign' THEN repairs.latitude WHEN 'swap' THEN repairs.longitude ELSE north END AS latitude,
    CASE repair WHEN 'sign' THEN -repairs.longitude WHEN 'swap' THEN repairs.latitude ELSE east END AS longitude
FROM repairs
