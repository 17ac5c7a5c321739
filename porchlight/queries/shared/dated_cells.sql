-- Every value of both tables as text, with the date columns read first.
SELECT * REPLACE (CASE WHEN column_name LIKE '%_date' THEN (read_date(cell))::VARCHAR ELSE cell END AS cell)
FROM raw_cells
