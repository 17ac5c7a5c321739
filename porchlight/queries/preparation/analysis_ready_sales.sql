WITH judged AS (
    SELECT listing_key, extract_month, county_or_parish, close_price,
        CASE
            WHEN property_type IS DISTINCT FROM 'Residential' THEN 'not_residential'
            WHEN close_price IS NULL THEN 'no_price'
            WHEN any_value_flag THEN 'invalid_value'
            WHEN negative_timeline_flag THEN 'timeline'
            WHEN NOT is_located THEN 'coordinates'
        END AS reason
    FROM all_sales
),
limits AS (
    SELECT county_or_parish AS county, quantile_cont(close_price, 0.99::DOUBLE) AS price_limit
    FROM judged WHERE reason IS NULL GROUP BY ALL
)
SELECT
    listing_key, extract_month, county_or_parish, close_price,
    coalesce(reason, CASE WHEN close_price > price_limit THEN 'price_tail' END) AS reject_reason
FROM judged LEFT JOIN limits ON county IS NOT DISTINCT FROM county_or_parish
