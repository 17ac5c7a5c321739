SELECT
    dataset, column_name, column_no, stored_type,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(cell IN ('True', 'False')) THEN 'boolean'
        WHEN stored_type IN ('bigint', 'double') OR count(read_number(cell)) = count(cell) THEN 'number'
        WHEN stored_type = 'date' OR count(read_date(cell)) = count(cell) THEN 'date'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS non_null,
    count(*) - non_null AS missing_count,
    round_even(missing_count / count(*) * 100 * 100, 0) / 100 AS missing_pct
FROM raw_cells
GROUP BY dataset, column_name, column_no, stored_type
