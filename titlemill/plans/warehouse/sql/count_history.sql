WITH runs AS (
    SELECT title, pdl_count, load_id,
        row_number() OVER (PARTITION BY title ORDER BY load_id)
            - row_number() OVER (PARTITION BY title, pdl_count ORDER BY load_id) AS run
    FROM staged_titles
    WHERE pdl_count IS NOT NULL
)
SELECT title, min(load_id) AS from_load_id,
    lead(min(load_id)) OVER (PARTITION BY title ORDER BY min(load_id)) AS to_load_id,
    pdl_count, count(*) AS loads
FROM runs
GROUP BY title, pdl_count, run
