WITH outside AS (
    SELECT latitude, longitude, count(*) AS sale_rows
    FROM district_sales WHERE is_located AND feature_pos IS NULL GROUP BY ALL
),
projected AS (
    SELECT
        latitude, longitude, feature_pos, district_name,
        111195 * cos(radians(latitude)) * (x1 - longitude) AS east,
        111195 * (y1 - latitude) AS north,
        111195 * cos(radians(latitude)) * (x2 - x1) AS dx,
        111195 * (y2 - y1) AS dy,
        least(1, greatest(0, -(east * dx + north * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
        sqrt(pow(east + along * dx, 2) + pow(north + along * dy, 2)) AS metres
    FROM outside JOIN district_edges
        ON latitude BETWEEN least(y1, y2) - 0.05 AND greatest(y1, y2) + 0.05
        AND longitude BETWEEN least(x1, x2) - 0.05 AND greatest(x1, x2) + 0.05
    WHERE district_type = 'Unified'
),
nearest AS (
    SELECT latitude, longitude, feature_pos, district_name, round(least_metres)::BIGINT AS distance_m
    FROM (SELECT *, min(metres) OVER (PARTITION BY latitude, longitude) AS least_metres FROM projected)
    WHERE least_metres <= 2000 AND metres <= least_metres + 0.1
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY feature_pos) = 1
)
SELECT * FROM outside LEFT JOIN nearest USING (latitude, longitude)
