WITH loaded AS (
    SELECT job_title, pieces, ${cleaned_cells}
    FROM (
        SELECT title AS job_title, title AS raw_title, pdl_count AS raw_count, []::text[] AS raw_cells,
            ${comma_pieces} AS pieces
        FROM staged_text
        QUALIFY count(*) OVER (PARTITION BY title) = 1
    )
)
SELECT job_title, pdl_count, related_title, count(related_title) AS copies
FROM (SELECT job_title, pdl_count, unnest(if(len(pieces) = 0, [NULL], pieces)) AS related_title FROM loaded)
WHERE pdl_count IS NOT NULL
GROUP BY job_title, pdl_count, related_title
