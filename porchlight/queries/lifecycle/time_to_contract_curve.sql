WITH waits AS (
    SELECT
        min(county_or_parish) AS county,
        (min(purchase_contract_date)::DATE <= DATE '2026-06-30') IS TRUE AS is_event,
        if(is_event, min(purchase_contract_date)::DATE, least(min(removal_date)::DATE, DATE '2026-06-30'))
            - min(listing_contract_date)::DATE AS duration
    FROM prepared_records
    WHERE dataset = 'listings' AND property_type = 'Residential' AND listing_key IS NOT NULL
    GROUP BY listing_key
),
steps AS (
    SELECT county AS county_or_parish, day_no, count(*) FILTER (duration >= day_no) AS at_risk,
        count(*) FILTER (is_event AND duration = day_no) AS contracts
    FROM (SELECT DISTINCT county, duration::INT AS day_no FROM waits WHERE is_event AND duration >= 0)
    JOIN waits USING (county)
    GROUP BY ALL
)
SELECT *, product(1 - contracts / at_risk) OVER (PARTITION BY county_or_parish ORDER BY day_no) AS waiting_share
FROM steps
