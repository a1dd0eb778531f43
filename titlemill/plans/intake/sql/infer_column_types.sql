WITH ${csv_records},
cells AS (
    SELECT drop_id, column_no, coalesce(fields[column_no + 1], '') AS cell, cell IN ${missing_markers} AS missing
    FROM records JOIN header_fields USING (drop_id)
    WHERE record_no > 0
)
SELECT drop_id, column_no,
    CASE
        WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'INT'
        WHEN bool_and(missing OR regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
            THEN 'FLOAT'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'BOOLEAN'
        ELSE 'TEXT'
    END AS column_type,
    count(*) FILTER (missing) AS missing_cells
FROM cells
GROUP BY drop_id, column_no
