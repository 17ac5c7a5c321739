SELECT
    feature_pos, layer_file, coalesce(crs, 'EPSG:4326') AS crs, district_name, district_type,
    coalesce(len(polygons), 0)::INT AS polygon_count,
    coalesce(len(flatten(list_transform(polygons, lambda rings: rings[2:]))), 0)::INT AS hole_count,
    coalesce(len(flatten(flatten(polygons))), 0) AS vertex_count
FROM district_polygons
