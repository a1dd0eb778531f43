WITH ${staged},
affected AS (
    SELECT title AS job_title, max(load_id) AS load_id
    FROM staged_titles
    WHERE top_related_titles IS NOT NULL AND title IN (SELECT job_title FROM job_titles)
    GROUP BY title
),
new_pairs AS (
    SELECT DISTINCT job_title, related_title, true AS wanted
    FROM staged_pairs JOIN affected USING (job_title, load_id)
),
old_pairs AS (
    SELECT job_title, related_title, min(id) AS id
    FROM related_titles JOIN affected USING (job_title)
    GROUP BY job_title, related_title
)
SELECT job_title, related_title,
    CASE WHEN id IS NULL THEN 'added' WHEN wanted THEN 'kept' ELSE 'removed' END AS change,
    if(wanted, id, NULL) AS kept_id
FROM new_pairs FULL JOIN old_pairs USING (job_title, related_title)
