-- The ten job titles with the most child rows.
SELECT job_title, count(related_title) AS count
FROM job_titles LEFT JOIN related_titles USING (job_title)
GROUP BY job_title
ORDER BY count DESC, job_title
LIMIT 10
