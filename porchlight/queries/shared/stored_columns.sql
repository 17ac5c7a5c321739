-- The name, position and type of every column of both tables.
SELECT dataset, column_name, column_no::INT AS column_no,
    lower(replace(column_type, 'VARCHAR', 'STRING')) AS stored_type
FROM (
    SELECT 'sold' AS dataset, row_number() OVER () AS column_no, * FROM (DESCRIBE sold)
    UNION ALL
    SELECT 'listings', row_number() OVER (), * FROM (DESCRIBE listings)
)
