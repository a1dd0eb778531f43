WITH incoming AS (
    SELECT title AS job_title, pdl_count, max(load_id) AS last_load_id
    FROM staged_titles
    WHERE pdl_count IS NOT NULL
    GROUP BY title, pdl_count
)
SELECT md5(job_title || ',' || pdl_count)::uuid::text AS row_id, job_title, pdl_count,
    CASE WHEN known IS NULL THEN 'inserted' WHEN last_load_id IS NULL THEN 'kept' ELSE 'matched' END AS action,
    last_load_id
FROM (SELECT *, true AS known FROM job_titles) FULL JOIN incoming USING (job_title, pdl_count)
