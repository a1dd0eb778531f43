WITH children AS (SELECT * FROM related_titles SEMI JOIN job_titles USING (job_title))
SELECT job_title, pdl_count,
    (SELECT count(*) FROM children c WHERE c.job_title = j.job_title) AS related_rows,
    (SELECT count(DISTINCT related_title) FROM children c WHERE c.job_title = j.job_title) AS distinct_related,
    (SELECT count(DISTINCT c.job_title) FROM children c WHERE related_title = j.job_title) AS listed_by
FROM job_titles j
