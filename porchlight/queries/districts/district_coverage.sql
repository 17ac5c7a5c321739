SELECT
    grouping(county_or_parish) = 1 AS is_total,
    county_or_parish,
    count(*) AS total_rows,
    count(*) FILTER (NOT missing_coords_flag) AS eligible_rows,
    count(district_name) AS matched_rows,
    total_rows - eligible_rows AS no_coordinates_rows,
    eligible_rows - matched_rows AS outside_rows
FROM district_sales
GROUP BY ROLLUP (county_or_parish)
