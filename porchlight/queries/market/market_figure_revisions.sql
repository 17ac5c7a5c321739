WITH extracts AS (SELECT DISTINCT extract_month AS as_of_month FROM sold),
standing AS (
    SELECT as_of_month, property_type, county_or_parish, close_month AS year_month, close_price
    FROM all_sales JOIN extracts ON extract_month <= as_of_month
    WHERE listing_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_key, as_of_month
        ORDER BY extract_month DESC, close_date DESC, close_price DESC, county_or_parish DESC, property_type DESC
    ) = 1
),
figures AS (
    SELECT county_or_parish, year_month, as_of_month, count(*) AS sales,
        (quantile_disc(close_price, 0.5) - quantile_disc(-close_price, 0.5)) / 2 AS median_price
    FROM standing
    WHERE property_type = 'Residential' AND close_price > 0 AND county_or_parish IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT county_or_parish, year_month, as_of_month, coalesce(sales, 0) AS sale_count, median_price,
        coalesce(lag(sales) OVER history, 0) AS previous_count, lag(median_price) OVER history AS previous_median
    FROM (SELECT DISTINCT county_or_parish, year_month, extracts.as_of_month FROM figures, extracts)
    LEFT JOIN figures USING (county_or_parish, year_month, as_of_month)
    WINDOW history AS (PARTITION BY county_or_parish, year_month ORDER BY as_of_month)
)
SELECT
    county_or_parish, year_month, as_of_month,
    (row_number() OVER (PARTITION BY county_or_parish, year_month ORDER BY as_of_month))::INT AS revision_no,
    sale_count, median_price, previous_count, previous_median
FROM compared
WHERE sale_count <> previous_count OR median_price IS DISTINCT FROM previous_median
