WITH cells AS (
    SELECT dataset, row_no, column_name, overlap_group,
        CASE WHEN stored_type <> 'double' THEN cell WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell END
            AS cell
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM raw_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_no))))
    JOIN stored_columns USING (dataset, column_name)
    JOIN redundant_columns USING (dataset, column_name)
),
counts AS (
    SELECT dataset, a.column_name AS source_column, b.column_name AS target_column, overlap_group,
        a.cell AS source, count(b.cell) AS held
    FROM cells a JOIN cells b USING (dataset, row_no, overlap_group)
    WHERE a.column_name <> b.column_name
    GROUP BY dataset, source_column, target_column, overlap_group, source, b.cell
),
sources AS (
    SELECT * EXCLUDE held, sum(held) AS held, count(*) FILTER (held > 0) AS targets, max(held) AS commonest
    FROM counts GROUP BY ALL
)
SELECT dataset, source_column, target_column, overlap_group,
    sum(if(source IS NULL, 0, held))::BIGINT AS paired_rows,
    sum(if(source IS NULL, held, 0))::BIGINT AS target_only_rows,
    count(source) FILTER (targets > 0) AS source_values,
    count(source) FILTER (targets > 1) AS ambiguous_values,
    sum(if(source IS NULL, 0, commonest))::BIGINT AS agreeing_rows,
    agreeing_rows / nullif(paired_rows, 0) AS agreement,
    ambiguous_values = 0 AND target_only_rows = 0 AS derivable
FROM sources
GROUP BY dataset, source_column, target_column, overlap_group
