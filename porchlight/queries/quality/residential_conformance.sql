SELECT
    dataset,
    coalesce(bool_and(property_type = 'Residential'), true) AS only_expected,
    round_even(count(*) FILTER (property_type = 'Residential') / count(*) * 100 * 100, 0) / 100 AS expected_share_pct,
    count(*) FILTER (property_type IS DISTINCT FROM 'Residential') AS other_rows
FROM raw_records
GROUP BY dataset
