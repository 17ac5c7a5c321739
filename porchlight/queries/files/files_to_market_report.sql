WITH sales AS (
    SELECT
        county_or_parish,
        read_number(close_price) AS price,
        read_number(original_list_price) AS first_asked,
        read_number(living_area) AS area,
        read_number(days_on_market) AS market_days,
        read_number(bedrooms_total) AS beds,
        read_number(bathrooms_total_integer) AS baths,
        read_number(latitude) AS latitude,
        read_number(longitude) AS longitude,
        read_date(listing_contract_date) AS listed,
        read_date(purchase_contract_date) AS agreed,
        read_date(close_date) AS closed
    FROM extract_rows
    WHERE dataset = 'sold' AND extract_month BETWEEN '2024-01-01' AND '2026-06-01' AND surplus <= 0
        AND property_type = 'Residential'
),
busiest AS (
    SELECT
        county_or_parish,
        count(*) AS row_count,
        count(price) AS record_count,
        median(price) AS median_close_price,
        median(price / area) FILTER (area > 0) AS median_price_per_sqft,
        avg(market_days) AS avg_days_on_market,
        avg(price / nullif(first_asked, 0)) AS avg_price_ratio,
        count(rate_30yr_fixed) AS rows_with_rate,
        count(district_name) AS rows_with_district,
        count(*) FILTER (
            least(price, area) <= 0 OR least(market_days, beds, baths) < 0
            OR listed > agreed OR agreed > closed OR listed > closed
            OR (latitude BETWEEN 32.5 AND 42 AND longitude BETWEEN -124 AND -114) IS NOT TRUE
        ) AS flagged_rows
    FROM sales
    LEFT JOIN monthly_rates ON year_month = strftime(closed, '%Y-%m')
    LEFT JOIN (SELECT * FROM point_districts WHERE district_type = 'Unified') USING (latitude, longitude)
    WHERE county_or_parish IS NOT NULL
    GROUP BY ALL
    ORDER BY row_count DESC, county_or_parish
    LIMIT 15
)
SELECT
    county_or_parish,
    row_number() OVER (ORDER BY median_close_price DESC NULLS LAST, county_or_parish)::INT AS price_rank,
    * EXCLUDE (county_or_parish)
FROM busiest
