-- Every value of both tables as text, with NaN as null.
WITH cells AS (
    SELECT 'sold' AS dataset, *
    FROM (SELECT extract_month AS extracted, COLUMNS(*)::VARCHAR FROM sold)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE extracted)))
    UNION ALL
    SELECT 'listings', *
    FROM (SELECT extract_month AS extracted, COLUMNS(*)::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE extracted)))
)
SELECT * REPLACE (CASE WHEN stored_type <> 'double' OR cell NOT LIKE '%nan' THEN cell END AS cell)
FROM cells JOIN stored_columns USING (dataset, column_name)
