SELECT (row_number() OVER (ORDER BY pdl_count DESC, job_title))::int AS place, job_title, pdl_count,
    count(id) AS related_rows
FROM job_titles LEFT JOIN related_titles USING (job_title)
GROUP BY job_title, pdl_count
QUALIFY place <= 10
