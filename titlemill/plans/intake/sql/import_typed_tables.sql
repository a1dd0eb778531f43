WITH ${csv_records},
filled AS (
    SELECT *, drop_id = min(drop_id) OVER (PARTITION BY table_name) AS is_first FROM well_formed WHERE data_records > 0
),
named AS (
    SELECT drop_id, column_no,
        row_number() OVER (PARTITION BY drop_id, normalised ORDER BY column_no) - 1 AS repeats,
        concat_ws('.', normalised, nullif(repeats, 0)) AS name
    FROM header_fields
    WHERE NOT holds_list
),
cells AS MATERIALIZED (
    SELECT drop_id, table_name, is_first, name, coalesce(fields[column_no + 1], '') AS cell,
        cell IN ${missing_markers} AS missing,
        regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number,
        lower(cell) IN ('true', 'false') AS is_truth,
        try_cast(regexp_extract(cell, '^[${white_space}]*([+-]?[0-9]+)(\.0)?[${white_space}]*$', 1) AS int) AS counted
    FROM records JOIN named USING (drop_id) JOIN filled USING (drop_id)
    WHERE record_no > 0
),
declared AS (
    SELECT table_name, name,
        CASE
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'INT'
            WHEN bool_and(missing OR is_number) THEN 'FLOAT'
            WHEN bool_and(is_truth) THEN 'BOOLEAN'
            ELSE 'TEXT'
        END AS kind
    FROM cells
    WHERE is_first
    GROUP BY ALL
),
faults AS (
    SELECT drop_id, min(name) FILTER (kind IS NULL) AS stranger,
        min(name) FILTER (NOT missing AND (
            kind = 'INT' AND counted IS NULL OR kind = 'FLOAT' AND NOT is_number OR kind = 'BOOLEAN' AND NOT is_truth
        )) AS misfit
    FROM cells LEFT JOIN declared USING (table_name, name)
    GROUP BY drop_id
)
SELECT drop_id, table_name,
    CASE WHEN stranger IS NOT NULL THEN 'unknown_column' WHEN misfit IS NOT NULL THEN 'wrong_type' ELSE 'appended' END
        AS outcome,
    coalesce(stranger, misfit) AS bad_column,
    if(outcome = 'appended', data_records, 0) AS rows_stored
FROM filled LEFT JOIN faults USING (drop_id)
