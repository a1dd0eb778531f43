-- received: every row of title_rows, cleaned. lines: the same with each line once.
received AS (
    SELECT file_id, line_no, modified_at, landed_at, raw_title, raw_count, raw_cells, ${cleaned_cells}
    FROM (
        SELECT file_id, line_no, modified_at, landed_at, title AS raw_title, pdl_count AS raw_count,
            [top_related_titles, unnamed_3, unnamed_4, unnamed_5, unnamed_6, unnamed_7, unnamed_8,
             unnamed_9, unnamed_10, unnamed_11] AS raw_cells
        FROM title_rows
    )
),
lines AS (SELECT DISTINCT * FROM received)
