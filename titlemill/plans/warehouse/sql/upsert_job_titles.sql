WITH incoming AS (
    SELECT title AS job_title, last(pdl_count ORDER BY load_id) AS new_count
    FROM staged_titles
    WHERE pdl_count IS NOT NULL
    GROUP BY title
)
SELECT job_title, coalesce(new_count, old.pdl_count) AS pdl_count, old.pdl_count AS old_count,
    CASE WHEN old_count IS NULL THEN 'inserted' WHEN old_count != new_count THEN 'updated' ELSE 'unchanged' END
        AS action
FROM job_titles old FULL JOIN incoming USING (job_title)
