SELECT
    dataset,
    grouping(county_or_parish) = 1 AS is_total,
    county_or_parish,
    count(*) AS value_count,
    round_even(median(days_on_market) * 10, 0) / 10 AS median_days,
    round_even(avg(days_on_market) * 10, 0) / 10 AS mean_days,
    round_even(quantile_cont(days_on_market, 0.75) * 10, 0) / 10 AS p75_days,
    round_even(quantile_cont(days_on_market, 0.95) * 10, 0) / 10 AS p95_days
FROM typed_records
WHERE property_type = 'Residential' AND days_on_market IS NOT NULL AND (dataset = 'sold' OR days_on_market >= 0)
GROUP BY dataset, ROLLUP (county_or_parish)
