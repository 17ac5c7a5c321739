SELECT
    dataset, date_column,
    count(*) - count(cell) AS null_before,
    count(instant) FILTER (contains(cell, '/')) AS first_form,
    count(*) FILTER (trim(cell, ' ') <> '') - first_form AS retried,
    count(instant) - first_form AS recovered,
    retried - recovered AS still_null,
    count(cell) - count(instant) AS nulls_introduced
FROM date_cells
GROUP BY dataset, date_column
