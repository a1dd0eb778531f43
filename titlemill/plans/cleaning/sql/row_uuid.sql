WITH ${lines},
hashed AS (
    SELECT file_id, line_no, md5(array_to_string(
        [if(cell NOT IN ${missing_markers}, cell, 'nan') FOR cell IN [raw_title, raw_count] || raw_cells], ','
    ))::uuid::text AS row_id
    FROM lines
)
SELECT *, count(*) OVER (PARTITION BY row_id) AS copies,
    row_number() OVER (PARTITION BY row_id ORDER BY file_id, line_no) = 1 AS is_first
FROM hashed
