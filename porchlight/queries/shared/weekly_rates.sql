SELECT (read_date(observation_date))::DATE AS rate_day, read_number(rate_30yr_fixed) AS rate
FROM mortgage_rates
