WITH parts AS (
    SELECT feature_pos, crs, generate_subscripts(polygons, 1) - 1 AS polygon_no, unnest(polygons) AS rings
    FROM district_polygons
),
outlines AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring FROM parts),
corners AS (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring) AS xy FROM outlines)
SELECT
    feature_pos, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
    if(crs = 'EPSG:3857', degrees(xy[1] / 6378137), xy[1]) AS longitude,
    if(crs = 'EPSG:3857', degrees(atan(sinh(xy[2] / 6378137))), xy[2]) AS latitude
FROM corners
