WITH sales AS (
    SELECT DISTINCT listing_key, close_date, close_price, living_area, latitude, longitude
    FROM home_sales
    WHERE listing_key IS NOT NULL AND close_date IS NOT NULL AND close_price > 0 AND living_area > 0 AND is_located
),
nearest AS (
    SELECT
        sale.*,
        other.close_price / other.living_area AS unit_price,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(other.latitude - sale.latitude) / 2), 2)
            + cos(radians(sale.latitude)) * cos(radians(other.latitude))
                * pow(sin(radians(other.longitude - sale.longitude) / 2), 2)
        )) AS metres
    FROM sales AS sale JOIN sales AS other ON other.latitude BETWEEN sale.latitude - 0.02 AND sale.latitude + 0.02
    WHERE other.listing_key <> sale.listing_key AND other.close_date < sale.close_date
        AND other.close_date >= sale.close_date - INTERVAL 180 DAY AND metres <= 2000
    QUALIFY row_number() OVER (
        PARTITION BY sale ORDER BY metres, other.close_date DESC, other.listing_key, unit_price
    ) <= 5
)
SELECT
    sales.*,
    count(unit_price)::INT AS comparable_count,
    median(unit_price) AS median_price_per_sqft,
    median(unit_price) * min(sales.living_area) AS estimated_price
FROM sales NATURAL LEFT JOIN nearest
GROUP BY ALL
