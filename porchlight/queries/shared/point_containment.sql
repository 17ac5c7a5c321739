-- Every point in the data with every feature whose area holds it, by counting crossings of a ray.
WITH points AS (
    SELECT latitude, longitude FROM typed_records
    UNION
    SELECT read_number(latitude), read_number(longitude) FROM extract_rows
),
boxes AS (
    SELECT feature_pos, polygon_no, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM district_edges GROUP BY ALL
)
SELECT DISTINCT latitude, longitude, feature_pos, district_name, district_type
FROM points
JOIN boxes ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
JOIN district_edges USING (feature_pos, polygon_no)
GROUP BY latitude, longitude, feature_pos, district_name, district_type, polygon_no
HAVING count(*) FILTER (
        (y1 > latitude) <> (y2 > latitude) AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    ) % 2 = 1
    AND NOT bool_or(
        (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
        AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
        AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
