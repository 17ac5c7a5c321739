SELECT
    dataset, flag_name, count(*) FILTER (is_set) AS flagged_rows,
    round_even(flagged_rows / count(*) * 100 * 100, 0) / 100 AS flagged_pct
FROM (SELECT dataset, COLUMNS(lambda name: name LIKE '%flag' AND name NOT LIKE 'any%') FROM prepared_records)
UNPIVOT (is_set FOR flag_name IN (COLUMNS(* EXCLUDE dataset)))
WHERE dataset = 'sold' OR flag_name NOT IN (
    'invalid_original_list_price_flag', 'invalid_listing_to_contract_flag', 'invalid_contract_to_close_flag'
)
GROUP BY dataset, flag_name
