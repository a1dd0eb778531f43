WITH marked AS (
    SELECT *, starts_with(related_title, ' ') AND lag(job_title) OVER (ORDER BY id) = job_title AS is_rest
    FROM related_titles
),
headed AS (SELECT *, max(if(is_rest, NULL, id)) OVER (PARTITION BY job_title ORDER BY id) AS head FROM marked)
SELECT head AS id, job_title, string_agg(related_title, ',' ORDER BY headed.id) AS related_title, count(*) AS pieces
FROM headed
GROUP BY head, job_title
HAVING pieces > 1
