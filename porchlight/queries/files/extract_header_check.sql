WITH declared AS (
    SELECT dataset, list(column_name) AS known FROM stored_columns WHERE column_name <> 'extract_month' GROUP BY ALL
)
SELECT
    file_path,
    len(header_names)::INT AS field_count,
    known.list_filter(lambda n: NOT list_contains(header_names, n))
        .list_sort().array_to_string(',') AS absent_columns,
    header_names.list_filter(lambda n: NOT list_contains(known, n))
        .list_distinct().list_sort().array_to_string(',') AS unknown_columns,
    header_names.list_filter(lambda n, place: list_position(header_names, n) < place)
        .list_distinct().list_sort().array_to_string(',') AS repeated_columns,
    list_has_all(header_names, [
        'property_type', 'listing_contract_date', 'purchase_contract_date', 'close_date', 'latitude', 'longitude'
    ]) AS has_required
FROM extract_fields JOIN declared USING (dataset)
WHERE is_header
