WITH series AS (
    SELECT *, 99 AS upper_pct FROM charted_values
    QUALIFY number <= quantile_cont(number, 0.99::DOUBLE) OVER (PARTITION BY dataset, column_name)
    UNION ALL
    SELECT *, 98 FROM charted_values
    WHERE column_name = 'days_on_market' AND (dataset = 'sold' OR number >= 0)
    QUALIFY number <= quantile_cont(number, 0.98::DOUBLE) OVER (PARTITION BY dataset)
),
ranges AS (
    SELECT dataset, column_name, upper_pct, if(min(number) = max(number), 0.5, 0) AS padding,
        min(number) - padding AS low, max(number) + padding AS high
    FROM series GROUP BY dataset, column_name, upper_pct
),
bins AS (
    SELECT dataset, column_name, upper_pct, bin_no::INT AS bin_no, low + bin_no * ((high - low) / 60) AS bin_low,
        if(bin_no = 59, high, low + (bin_no + 1) * ((high - low) / 60)) AS bin_high
    FROM (SELECT *, unnest(range(60)) AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (number >= bin_low AND (number < bin_high OR bin_no = 59)) AS value_count
FROM bins JOIN series USING (dataset, column_name, upper_pct)
GROUP BY ALL
