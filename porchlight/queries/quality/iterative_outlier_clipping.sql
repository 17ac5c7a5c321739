WITH RECURSIVE passes AS (
    SELECT county_or_parish, price_per_sqft, 0 AS pass_no FROM home_sales WHERE close_price > 0 AND living_area > 0
    UNION ALL
    SELECT county_or_parish, price_per_sqft, pass_no + 1
    FROM (
        SELECT *, (
            abs(ln(price_per_sqft) - avg(ln(price_per_sqft)) OVER county)
                > 3 * nullif(stddev_samp(ln(price_per_sqft)) OVER county, 0)
        ) IS TRUE AS is_outlier
        FROM passes
        WINDOW county AS (PARTITION BY county_or_parish)
    )
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY county_or_parish)
)
SELECT
    county_or_parish,
    pass_no AS rounds,
    count(*) AS kept_rows,
    max(count(*)) OVER county - count(*) AS removed_rows,
    min(price_per_sqft) AS min_price_per_sqft,
    max(price_per_sqft) AS max_price_per_sqft,
    avg(price_per_sqft) AS mean_price_per_sqft
FROM passes
GROUP BY county_or_parish, pass_no
WINDOW county AS (PARTITION BY county_or_parish)
QUALIFY pass_no = max(pass_no) OVER county
