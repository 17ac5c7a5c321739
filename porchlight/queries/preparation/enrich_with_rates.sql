WITH dated AS (
    SELECT dataset, listing_key, extract_month, if(dataset = 'sold', close_date, listing_contract_date) AS rate_date,
        strftime(rate_date, '%Y-%m') AS year_month
    FROM typed_records
)
SELECT dated.*, rate_30yr_fixed FROM dated LEFT JOIN monthly_rates USING (year_month)
