WITH figures AS (
    SELECT unnest(map_entries(MAP {
        'Residential share %': avg((property_type IS NOT DISTINCT FROM 'Residential')::INT) * 100,
        'Median ListPrice': median(list_price) FILTER (list_price > 0),
        'Mean ListPrice': avg(list_price) FILTER (list_price > 0),
        'Median DaysOnMarket': median(days_on_market) FILTER (days_on_market >= 0),
        'Mean DaysOnMarket': avg(days_on_market) FILTER (days_on_market >= 0),
        '% Listings with Price Reduction': avg((price_change_pct < -0.5)::INT) * 100,
        '% Listings with Price Increase': avg((price_change_pct > 0.5)::INT) * 100,
        'Median Price Change %': median(price_change_pct)
    })) AS figure
    FROM prepared_records
    WHERE dataset = 'listings'
),
scaled AS (
    SELECT *,
        CASE WHEN figure.key LIKE '%DaysOnMarket' THEN 10 WHEN figure.key LIKE '%Change%' THEN 10000 ELSE 100 END
            AS scale
    FROM figures
)
SELECT figure.key AS metric, round_even(figure.value * scale, 0) / scale AS metric_value FROM scaled
