WITH cells AS (
    SELECT dataset, row_no, column_name, CASE WHEN isfinite(number) THEN number + 0.0 END AS number
    FROM (SELECT row_number() OVER () AS row_no, * FROM typed_records)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        close_price, list_price, original_list_price, living_area, days_on_market, year_built, bedrooms_total,
        bathrooms_total_integer, lot_size_acres, lot_size_square_feet, association_fee, parking_total, garage_spaces
    ))
    SEMI JOIN numeric_values USING (dataset, column_name)
),
pairs AS (
    SELECT dataset, a.column_name AS column_a, b.column_name AS column_b,
        a.number + 0 * b.number AS x, b.number + 0 * a.number AS y
    FROM cells a JOIN cells b USING (dataset, row_no)
    WHERE a.column_name < b.column_name
),
ranked AS (
    SELECT *,
        x / max(abs(x)) OVER pair AS scaled_x, y / max(abs(y)) OVER pair AS scaled_y,
        rank() OVER (pair ORDER BY x) + count(x) OVER (pair ORDER BY x) AS rank_x,
        rank() OVER (pair ORDER BY y) + count(y) OVER (pair ORDER BY y) AS rank_y,
        x IS NOT NULL AND min(x) OVER pair < max(x) OVER pair AND min(y) OVER pair < max(y) OVER pair AS counts
    FROM pairs
    WINDOW pair AS (PARTITION BY dataset, column_a, column_b)
)
SELECT dataset, column_a, column_b, count(x) AS pair_count,
    corr(scaled_x, scaled_y) FILTER (counts) AS pearson, corr(rank_x, rank_y) FILTER (counts) AS spearman
FROM ranked
GROUP BY dataset, column_a, column_b
