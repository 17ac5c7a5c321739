-- The thirty months that the monthly reports cover.
SELECT month_start::DATE AS month_start, strftime(month_start, '%Y-%m') AS year_month
FROM generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months (month_start)
