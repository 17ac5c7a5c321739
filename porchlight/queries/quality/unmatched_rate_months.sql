WITH months AS (
    SELECT dataset, year_month, count(*) AS unmatched_rows
    FROM enrich_with_rates WHERE rate_30yr_fixed IS NULL GROUP BY ALL
)
SELECT
    dataset, row_number() OVER (PARTITION BY dataset ORDER BY unmatched_rows DESC, year_month)::INT AS month_rank,
    year_month, unmatched_rows, rows_with_rate, rows_without_rate
FROM months JOIN rate_coverage USING (dataset)
QUALIFY month_rank <= 10
