-- The non-empty CSV records as lists of fields, each with its file's header, dataset and month.
WITH split AS (
    SELECT file_path, record_no, regexp_extract(file_path, '[^/]*$') AS file_name,
        list_transform(
            regexp_extract_all(',' || ltrim(record_text, chr(65279)), ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM extract_records
    WHERE record_text <> ''
)
SELECT
    file_path,
    record_no,
    CASE WHEN file_name LIKE 'Sold%' THEN 'sold' ELSE 'listings' END AS dataset,
    try_strptime(regexp_extract(file_name, '^(?:Sold|Listing)(\d{6})\.csv$', 1), '%Y%m')::DATE AS extract_month,
    row_number() OVER in_file = 1 AS is_header,
    first_value(fields) OVER in_file AS header_names,
    list_transform(fields, lambda field: read_field(field)) AS cells
FROM split
WINDOW in_file AS (PARTITION BY file_path ORDER BY record_no)
