-- Every non-null list element of staged_titles, and every staged title's first count.
staged_pairs AS (
    SELECT *
    FROM (SELECT load_id, title AS job_title, unnest(top_related_titles) AS related_title FROM staged_titles)
    WHERE related_title IS NOT NULL
),
staged_parents AS (
    SELECT title AS job_title, first(pdl_count ORDER BY load_id) AS pdl_count
    FROM staged_titles
    WHERE pdl_count IS NOT NULL
    GROUP BY title
)
