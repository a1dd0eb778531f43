WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY job_title) AS size
    FROM (SELECT DISTINCT job_title, related_title FROM related_titles SEMI JOIN job_titles USING (job_title))
    QUALIFY size >= 5
)
SELECT a.job_title AS title_a, b.job_title AS title_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b USING (related_title)
WHERE a.job_title < b.job_title
GROUP BY title_a, title_b, a.size, b.size
HAVING 5 * shared >= 3 * (a.size + b.size - shared)
