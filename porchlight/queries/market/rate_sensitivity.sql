WITH lagged AS (
    SELECT *, strftime((year_month || '-01')::DATE - to_months(lag_months), '%Y-%m') AS rate_month
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM county_monthly_trend)
)
SELECT
    county_or_parish,
    lag_months,
    count(rate_30yr_fixed)::INT AS paired_months,
    CASE WHEN paired_months >= 3
        THEN nullif(corr(sale_count, rate_30yr_fixed), 'nan'::DOUBLE) END AS volume_correlation,
    CASE WHEN count(median_price + rate_30yr_fixed) >= 3
        THEN nullif(corr(median_price, rate_30yr_fixed), 'nan'::DOUBLE) END AS price_correlation
FROM lagged LEFT JOIN monthly_rates ON rate_month = monthly_rates.year_month
GROUP BY county_or_parish, lag_months
