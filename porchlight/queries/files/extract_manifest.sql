WITH expected AS (
    SELECT unnest(['sold', 'listings']) AS dataset, month_start AS extract_month FROM report_months
)
SELECT
    dataset,
    extract_month,
    count(DISTINCT file_path) AS files_loaded,
    files_loaded = 0 AS skipped,
    count(*) FILTER (surplus <= 0) AS rows_read,
    count(*) FILTER (surplus > 0) AS rows_set_aside,
    count(*) FILTER (surplus <= 0 AND property_type = 'Residential') AS residential_rows,
    rows_read - residential_rows AS rows_removed
FROM expected
LEFT JOIN (SELECT DISTINCT dataset, extract_month, file_path FROM extract_fields) USING (dataset, extract_month)
LEFT JOIN (SELECT file_path, surplus, property_type FROM extract_rows) USING (file_path)
GROUP BY dataset, extract_month
