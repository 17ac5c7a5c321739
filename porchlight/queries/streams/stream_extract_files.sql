SELECT
    file_path, dataset, count(*) AS stored_rows, count(read_number(list_price)) AS priced_rows,
    sum(read_number(list_price)) AS total_list_price
FROM extract_rows
WHERE extract_month >= '2024-01-01' AND surplus <= 0 AND property_type = 'Residential'
GROUP BY file_path, dataset
