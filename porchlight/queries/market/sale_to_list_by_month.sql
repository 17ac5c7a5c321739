SELECT
    county_or_parish,
    yr_mo,
    count(*) AS record_count,
    round_even(count(*) FILTER (sale_to_list > 1) / count(*) * 100 * 100, 0) / 100 AS above_list_pct,
    round_even(count(*) FILTER (sale_to_list = 1) / count(*) * 100 * 100, 0) / 100 AS at_list_pct,
    round_even(count(*) FILTER (sale_to_list < 1) / count(*) * 100 * 100, 0) / 100 AS below_list_pct,
    round_even(median(sale_to_list) * 100 * 100, 0) / 100 AS median_sale_to_list_pct
FROM home_sales
WHERE sale_to_list IS NOT NULL
GROUP BY county_or_parish, yr_mo
