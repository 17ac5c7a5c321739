SELECT
    county_or_parish,
    mls_status,
    count(*) AS record_count,
    round_even(count(*) FILTER (price_change_pct < -0.5) / count(*) * 100 * 100, 0) / 100 AS reduced_pct,
    round_even(count(*) FILTER (price_change_pct > 0.5) / count(*) * 100 * 100, 0) / 100 AS increased_pct,
    round_even(count(*) FILTER (abs(price_change_pct) <= 0.5) / count(*) * 100 * 100, 0) / 100 AS unchanged_pct,
    round_even(median(price_change_pct) * 10000, 0) / 10000 AS median_change_pct
FROM prepared_records
WHERE dataset = 'listings' AND property_type = 'Residential' AND price_change_pct IS NOT NULL
GROUP BY county_or_parish, mls_status
