WITH published AS (
    SELECT rate_day AS published_on, avg(rate) AS rate
    FROM weekly_rates WHERE rate_day IS NOT NULL AND rate IS NOT NULL GROUP BY ALL
)
SELECT
    listing_key,
    extract_month,
    contract_day,
    CASE WHEN contract_day - published_on <= 14 THEN published_on END AS rate_day,
    CASE WHEN rate_day IS NOT NULL THEN rate END AS weekly_rate,
    CASE WHEN close_price > 0 AND weekly_rate > 0
        THEN 0.8 * close_price * (weekly_rate / 1200) / (1 - pow(1 + weekly_rate / 1200, -360)) END AS monthly_payment
FROM (SELECT *, purchase_contract_date::DATE AS contract_day FROM home_sales)
ASOF LEFT JOIN published ON contract_day >= published_on
