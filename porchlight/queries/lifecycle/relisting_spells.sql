WITH periods AS (
    SELECT
        listing_key,
        min(listing_contract_date)::DATE AS opened,
        least(min(least(close_date, purchase_contract_date, removal_date))::DATE, DATE '2026-06-30') AS ended
    FROM prepared_records
    WHERE property_type = 'Residential' AND listing_key IS NOT NULL
    GROUP BY listing_key
    HAVING count(county_or_parish) > 0 AND opened <= ended
),
ordered AS (
    SELECT *, max(ended) OVER (
        PARTITION BY group_id ORDER BY opened, listing_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM periods JOIN property_identity_groups USING (listing_key)
),
numbered AS (
    SELECT *, count(*) FILTER (opened - reached > 30) OVER home AS spell, row_number() OVER home AS place
    FROM ordered
    WINDOW home AS (PARTITION BY group_id ORDER BY opened, listing_key)
)
SELECT
    arg_min(listing_key, place) AS first_key,
    arg_max(listing_key, place) AS last_key,
    group_id,
    count(*) AS listing_count,
    min(opened) AS first_day,
    max(ended) AS last_day,
    list_unique(flatten(list(range(opened, ended, INTERVAL 1 DAY))))::INT AS market_days,
    arg_max(ended - opened, place)::INT AS last_listing_days
FROM numbered
GROUP BY group_id, spell
