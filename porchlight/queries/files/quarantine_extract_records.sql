WITH checked AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS priority
    FROM (VALUES ([
        'close_price', 'list_price', 'original_list_price', 'living_area', 'bedrooms_total',
        'bathrooms_total_integer', 'days_on_market', 'latitude', 'longitude',
        'listing_contract_date', 'purchase_contract_date', 'close_date', 'contract_status_change_date'
    ])) AS lists (names)
),
present AS (
    SELECT file_path, record_no, priority, column_name, cells[list_position(header_names, column_name)] AS raw_value
    FROM extract_rows JOIN checked ON list_contains(header_names, column_name)
    WHERE surplus = 0 AND raw_value IS NOT NULL
)
SELECT file_path, record_no, if(column_name LIKE '%date', 'bad_date', 'bad_number') AS reason, column_name, raw_value
FROM present
WHERE if(reason = 'bad_date', read_date(raw_value) IS NULL, read_number(raw_value) IS NULL)
QUALIFY priority = min(priority) OVER (PARTITION BY file_path, record_no)
UNION ALL
SELECT file_path, record_no, if(surplus < 0, 'too_few_fields', 'too_many_fields'), NULL, NULL
FROM extract_rows
WHERE surplus <> 0
