WITH ${lines},
names AS (
    SELECT unnest(['title', 'pdl_count', 'top_related_titles'] || ['unnamed_' || n FOR n IN range(3, 12)])
        AS column_name, unnest(range(12)) AS column_no
),
cells AS (SELECT unnest([raw_title, raw_count] || raw_cells) AS cell, unnest(range(12)) AS cell_no FROM lines)
SELECT column_name,
    count(cell_no) - count(cell) AS null_cells,
    count(*) FILTER (cell IN ${missing_markers}) AS marker_cells,
    count(*) FILTER (regexp_full_match(cell, '[${white_space}]+')) AS blank_cells,
    count(cell) - marker_cells - blank_cells AS filled_cells
FROM names LEFT JOIN cells ON cell_no = column_no
GROUP BY column_name
