WITH gaps AS (
    SELECT dataset, column_name, count(*) - count(cell) AS missing_count,
        round_even(missing_count / count(*) * 100 * 100, 0) / 100 AS missing_pct
    FROM dated_cells
    GROUP BY dataset, column_name
)
SELECT *, missing_pct > 90 AS flag_90,
    row_number() OVER (PARTITION BY dataset ORDER BY missing_pct DESC, column_name)::INT AS missing_rank
FROM gaps
