SELECT dataset, year_built, count(*) AS row_count
FROM raw_records
WHERE year_built BETWEEN 1900 AND 2026
GROUP BY ALL
