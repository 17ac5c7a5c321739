WITH lives AS (
    SELECT
        min(county_or_parish) AS county,
        strftime(min(listing_contract_date), '%Y-%m') AS started,
        min(close_month) AS closed,
        strftime(min(least(close_date, purchase_contract_date, removal_date)), '%Y-%m') AS ended
    FROM prepared_records
    WHERE property_type = 'Residential' AND listing_key IS NOT NULL
    GROUP BY listing_key
)
SELECT
    county AS county_or_parish,
    year_month,
    count(*) FILTER (started = year_month) AS new_listings,
    count(*) FILTER (closed = year_month) AS closed_sales,
    count(*) FILTER (started <= year_month AND (ended IS NULL OR ended > year_month)) AS active_listings,
    active_listings / nullif(closed_sales, 0) AS months_of_supply
FROM lives JOIN report_months ON county IS NOT NULL AND started IS NOT NULL
GROUP BY county, year_month
