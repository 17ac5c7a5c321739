WITH counts AS (
    SELECT
        dataset,
        count(*) AS all_rows,
        count(*) FILTER (is_home) AS homes,
        [
            all_rows - homes,
            count(*) FILTER (is_home AND rate_30yr_fixed IS NULL),
            count(*) FILTER (is_home AND any_value_flag),
            count(*) FILTER (is_home AND any_consistency_flag),
            count(*) FILTER (is_home AND district_name IS NULL)
        ] AS marked
    FROM (SELECT *, property_type = 'Residential' AS is_home FROM prepared_records)
    LEFT JOIN monthly_rates
        ON year_month = strftime(if(dataset = 'sold', close_date, listing_contract_date), '%Y-%m')
    LEFT JOIN (SELECT * FROM point_districts WHERE district_type = 'Unified') USING (latitude, longitude)
    GROUP BY dataset
),
stages AS (
    SELECT *, unnest(['residential', 'rates', 'values', 'consistency', 'features']) AS stage,
        unnest([1, 1, 2, 2, 2]) AS attempt, unnest(marked) AS marked_rows
    FROM counts
)
SELECT dataset, stage, attempt, if(stage = 'residential', all_rows, homes) AS rows_in, homes AS rows_out, marked_rows
FROM stages
WHERE dataset = 'sold' OR stage <> 'features'
