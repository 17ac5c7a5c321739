SELECT
    dataset, date_column,
    count(*) - count(instant) AS unparsed_rows,
    count(*) FILTER (instant > TIMESTAMP '2026-07-31') AS future_rows,
    count(*) FILTER (instant < TIMESTAMP '2000-01-01') AS before_2000_rows
FROM date_cells
GROUP BY ALL
