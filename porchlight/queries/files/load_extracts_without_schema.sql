WITH named_fields AS (
    SELECT *, unnest(list_distinct(header_names)) AS column_name
    FROM extract_fields
    WHERE extract_month BETWEEN '2024-01-01' AND '2026-06-01' AND len(cells) <= len(header_names)
),
texts AS (
    SELECT dataset, file_path, column_name,
        CASE WHEN NOT is_header THEN cells[list_position(header_names, column_name)] END AS cell
    FROM named_fields
),
counted AS (
    SELECT
        dataset, file_path, column_name,
        count(cell) AS present_values,
        max(read_number(cell)) AS greatest_number,
        count(read_date(cell)) FILTER (cell LIKE '%/%') AS slashes,
        count(read_date(cell)) FILTER (cell NOT LIKE '%/%') AS dashes,
        CASE count(cell)
            WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (cell IN ('True', 'False')) THEN 'boolean'
            WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d{1,18} *')) THEN 'bigint'
            WHEN count(read_number(cell)) THEN 'double'
            ELSE 'string'
        END AS fitting
    FROM texts
    GROUP BY dataset, column_name, ROLLUP (file_path)
)
SELECT
    dataset, own.file_path, column_name,
    if(suffix(column_name, '_date'), if(own.slashes > own.dashes, 'slash_date', 'dash_date'), own.fitting) AS file_type,
    if(suffix(column_name, '_date'), 'timestamp', whole.fitting) AS stored_type,
    own.present_values,
    if(stored_type = 'timestamp', greatest(own.slashes, own.dashes), own.present_values) AS stored_values,
    CASE WHEN stored_type IN ('bigint', 'double') THEN own.greatest_number END AS max_number
FROM counted AS own JOIN counted AS whole USING (dataset, column_name)
WHERE own.file_path IS NOT NULL AND whole.file_path IS NULL
