SELECT
    count(rate) AS observations,
    count(*) - count(rate) AS dropped_rows,
    count(rate) FILTER (rate_day IS NULL) AS undated_observations,
    min(rate_day) FILTER (rate IS NOT NULL) AS first_date,
    max(rate_day) FILTER (rate IS NOT NULL) AS last_date,
    min(rate) AS lowest_rate,
    max(rate) AS highest_rate
FROM weekly_rates
