-- Each feature's polygons in its own coordinates; null if it has no usable geometry.
SELECT
    *,
    CASE WHEN json_valid(geometry_json) AND coalesce(crs, 'EPSG:4326') IN ('EPSG:4326', 'OGC:CRS84', 'EPSG:3857')
        THEN geometry_json END AS usable_json,
    CASE usable_json ->> 'type'
        WHEN 'Polygon' THEN try_cast('[' || (usable_json ->> 'coordinates') || ']' AS DOUBLE[][][][])
        WHEN 'MultiPolygon' THEN try_cast(usable_json ->> 'coordinates' AS DOUBLE[][][][])
    END AS polygons
FROM school_districts
