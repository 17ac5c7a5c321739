SELECT
    dataset, metric, count(*) FILTER (applies) AS row_count,
    round_even(row_count / count(*) * 100 * 100, 0) / 100 AS share_pct
FROM (SELECT *, true AS is_record FROM prepared_records)
UNPIVOT (applies FOR metric IN (
    is_record AS "Total records",
    is_located AS "Valid coordinates",
    missing_coords_flag AS "Missing coordinates",
    zero_coords_flag AS "Zero coordinates",
    invalid_longitude_flag AS "Invalid longitude (positive)",
    out_of_state_flag AS "Out of California bounds"
))
GROUP BY dataset, metric
