WITH pairs AS (
    SELECT DISTINCT job_title, related_title
    FROM related_titles SEMI JOIN job_titles USING (job_title)
    WHERE job_title != related_title
)
SELECT pairs.job_title,
    (row_number() OVER (PARTITION BY pairs.job_title ORDER BY pdl_count DESC, related_title))::int AS place,
    related_title, pdl_count AS related_pdl_count
FROM pairs JOIN job_titles ON job_titles.job_title = related_title
QUALIFY place <= 3
