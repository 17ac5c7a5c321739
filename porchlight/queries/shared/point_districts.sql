-- The first district of each type that holds a point.
SELECT * FROM point_containment
QUALIFY feature_pos = min(feature_pos) OVER (PARTITION BY latitude, longitude, district_type)
