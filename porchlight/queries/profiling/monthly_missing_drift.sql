WITH gaps AS (
    SELECT dataset, extracted AS extract_month, column_name, count(*) AS row_count,
        count(*) - count(cell) AS missing_count, missing_count / row_count * 100 AS missing_pct
    FROM raw_cells
    WHERE column_name <> 'extract_month'
    GROUP BY dataset, extracted, column_name
)
SELECT
    *,
    lag(missing_pct) OVER months AS previous_missing_pct,
    (10 * missing_count > 9 * row_count AND lag(10 * missing_count <= 9 * row_count) OVER months) IS TRUE
        AS newly_sparse
FROM gaps
WINDOW months AS (PARTITION BY dataset, column_name ORDER BY extract_month)
