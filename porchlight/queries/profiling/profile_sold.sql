WITH figures AS (
    SELECT unnest(map_entries(MAP {
        'Residential share %': avg((property_type IS NOT DISTINCT FROM 'Residential')::INT) * 100,
        'Non-residential rows': count(*) FILTER (property_type IS DISTINCT FROM 'Residential'),
        'Median ClosePrice': median(close_price),
        'Mean ClosePrice': avg(close_price),
        'Median DaysOnMarket': median(days_on_market),
        'Mean DaysOnMarket': avg(days_on_market),
        'P75 DaysOnMarket': quantile_cont(days_on_market, 0.75),
        'P95 DaysOnMarket': quantile_cont(days_on_market, 0.95),
        '% Sold Above List': avg((sale_to_list > 1)::INT) * 100,
        '% Sold Below List': avg((sale_to_list < 1)::INT) * 100,
        '% Sold At List': avg((sale_to_list = 1)::INT) * 100,
        'Median Sale-to-List %': median(sale_to_list) * 100,
        'CloseDate before ListingDate (bad)': count(*) FILTER (close_date < listing_contract_date)
    })) AS figure
    FROM all_sales
),
scaled AS (
    SELECT *,
        if(figure.key LIKE '%DaysOnMarket', 10, 100)
            AS scale
    FROM figures
)
SELECT figure.key AS metric, round_even(figure.value * scale, 0) / scale AS metric_value FROM scaled
