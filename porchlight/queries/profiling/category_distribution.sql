WITH counts (dataset, column_name, category, row_count) AS (
    SELECT dataset, 'property_type', property_type, count(*) FROM raw_records GROUP BY ALL
    UNION ALL
    SELECT 'listings', 'mls_status', mls_status, count(*) FROM listings GROUP BY ALL
    UNION ALL
    SELECT 'school_districts', 'district_type', district_type, count(*) FROM school_districts GROUP BY ALL
),
totals AS (SELECT *, sum(row_count) OVER (PARTITION BY dataset, column_name) AS total FROM counts)
SELECT
    * EXCLUDE (total),
    round_even(row_count / total * 100 * 100, 0) / 100 AS share_pct,
    row_number() OVER (PARTITION BY dataset, column_name ORDER BY row_count DESC, category)::INT AS frequency_rank
FROM totals
