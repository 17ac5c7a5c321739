WITH series (measure, number) AS (
    SELECT 'sale_to_list', sale_to_list FROM all_sales WHERE sale_to_list BETWEEN 0.7 AND 1.3
    UNION ALL
    SELECT 'price_change_pct', price_change_pct FROM prepared_records
    WHERE dataset = 'listings' AND price_change_pct BETWEEN -30 AND 30
),
ranges AS (
    SELECT measure, if(min(number) = max(number), 0.5, 0) AS padding,
        min(number) - padding AS low, max(number) + padding AS high
    FROM series GROUP BY measure
),
bins AS (
    SELECT measure, bin_no::INT AS bin_no, low + bin_no * ((high - low) / 80) AS bin_low,
        if(bin_no = 79, high, low + (bin_no + 1) * ((high - low) / 80)) AS bin_high
    FROM (SELECT *, unnest(range(80)) AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (number >= bin_low AND (number < bin_high OR bin_no = 79)) AS value_count
FROM bins JOIN series USING (measure)
GROUP BY ALL
