WITH limited AS (
    SELECT *, quantile_cont(number, 0.99::DOUBLE) OVER (PARTITION BY dataset, column_name) AS trim_limit
    FROM charted_values
),
trimmed AS (SELECT * REPLACE (CASE WHEN number <= trim_limit THEN number END AS number) FROM limited),
boxes AS (
    SELECT dataset, column_name, quantile_cont(number, 0.25) AS q1, median(number) AS median_value,
        quantile_cont(number, 0.75) AS q3
    FROM trimmed GROUP BY ALL
),
whiskers AS (
    SELECT
        dataset, column_name, trim_limit, count(number) AS value_count, q1, median_value, q3,
        least(q1, min(number) FILTER (number >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(number) FILTER (number <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM trimmed JOIN boxes USING (dataset, column_name)
    GROUP BY dataset, column_name, trim_limit, q1, median_value, q3
)
SELECT
    whiskers.*,
    count(*) FILTER (number < whisker_low) AS outliers_low,
    count(*) FILTER (number > whisker_high) AS outliers_high
FROM whiskers JOIN trimmed USING (dataset, column_name)
GROUP BY ALL
