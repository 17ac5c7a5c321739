WITH places AS (
    SELECT file_path, unnest(header_names) AS field_name, generate_subscripts(header_names, 1) AS place
    FROM extract_fields
    WHERE is_header AND dataset = 'listings' AND extract_month IS NOT NULL
),
copies AS (
    SELECT file_path, place, regexp_replace(field_name, '\.1$', '') AS kept_name
    FROM places
    QUALIFY row_number() OVER (PARTITION BY file_path, field_name ORDER BY place) = 2 OR field_name LIKE '%.1'
)
SELECT
    file_path,
    kept_name || '.1' AS dropped_column,
    count(record_no) AS record_count,
    count(*) FILTER (cells[place] IS DISTINCT FROM cells[list_position(header_names, kept_name)])
        AS differing_records
FROM copies LEFT JOIN (SELECT * FROM extract_rows WHERE surplus <= 0) USING (file_path)
GROUP BY ALL
