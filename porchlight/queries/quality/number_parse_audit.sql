WITH tallies AS (
    SELECT dataset, column_name, cell, read_number(cell) IS NOT NULL AS is_number, count(*) AS times
    FROM raw_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        close_price, list_price, original_list_price, living_area, bedrooms_total, bathrooms_total_integer,
        days_on_market, latitude, longitude
    ))
    GROUP BY dataset, column_name, cell
)
SELECT
    dataset, column_name,
    sum(if(cell IS NULL, times, 0))::BIGINT AS null_before,
    sum(if(is_number, times, 0))::BIGINT AS readable,
    sum(times)::BIGINT - null_before - readable AS unreadable,
    first(cell ORDER BY times DESC, cell) FILTER (cell IS NOT NULL AND NOT is_number) AS commonest_unreadable
FROM tallies
GROUP BY dataset, column_name
