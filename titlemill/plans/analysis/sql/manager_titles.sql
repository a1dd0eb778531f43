SELECT round(avg(pdl_count))::bigint AS avg_pdl_count
FROM job_titles JOIN related_titles USING (job_title)
WHERE related_title = 'manager'
HAVING count(*) > 0
