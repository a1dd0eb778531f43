SELECT 'job_titles required values' AS rule, count(*) AS violations
FROM job_titles WHERE job_title IS NULL OR pdl_count IS NULL
UNION ALL
SELECT 'job_titles primary key', count(*) - count(DISTINCT job_title) FROM job_titles
UNION ALL
SELECT 'related_titles required values', count(*)
FROM related_titles WHERE id IS NULL OR job_title IS NULL OR related_title IS NULL
UNION ALL
SELECT 'related_titles primary key', count(id) - count(DISTINCT id) FROM related_titles
UNION ALL
SELECT 'related_titles foreign key', count(*) FROM related_titles ANTI JOIN job_titles USING (job_title)
