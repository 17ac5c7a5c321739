SELECT dataset, count(price) AS price_count, median(price) AS median_price, avg(price) AS mean_price
FROM (
    SELECT dataset, CASE WHEN dataset = 'sold' THEN close_price WHEN list_price > 0 THEN list_price END AS price
    FROM typed_records
)
GROUP BY ALL
