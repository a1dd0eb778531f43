WITH ${staged},
parents AS (
    SELECT *, false AS is_new FROM job_titles
    UNION ALL
    SELECT *, true FROM staged_parents ANTI JOIN job_titles USING (job_title)
),
child_rows AS (
    SELECT job_title, related_title, false AS added FROM related_titles
    UNION ALL
    SELECT DISTINCT job_title, related_title, true
    FROM staged_pairs ANTI JOIN related_titles USING (job_title, related_title)
)
SELECT job_title, pdl_count, is_new, count(*) FILTER (added) AS children_added, count(added) AS children
FROM parents LEFT JOIN child_rows USING (job_title)
GROUP BY job_title, pdl_count, is_new
