SELECT
    feature_pos, polygon_no, district_name, district_type, longitude AS x1, latitude AS y1,
    lead(longitude) OVER ring AS x2, lead(latitude) OVER ring AS y2
FROM districts_to_wgs84 JOIN school_districts USING (feature_pos)
WINDOW ring AS (PARTITION BY feature_pos, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
