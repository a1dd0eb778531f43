SELECT job_title, pdl_count, id, related_title
FROM job_titles LEFT JOIN related_titles USING (job_title)
WHERE job_title IN (SELECT job_title FROM base_titles)
