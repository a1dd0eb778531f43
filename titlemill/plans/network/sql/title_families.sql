WITH RECURSIVE ${network},
edges AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
labels(job_title, family) USING KEY (job_title) AS (
    SELECT job_title, job_title FROM nodes
    UNION ALL
    SELECT target, min(changed.family)
    FROM labels changed
    JOIN edges ON source = changed.job_title
    JOIN recurring.labels known ON known.job_title = target
    WHERE changed.family < known.family
    GROUP BY target
)
SELECT job_title, family, count(*) OVER same AS family_size, (sum(pdl_count) OVER same)::bigint AS family_count
FROM labels JOIN nodes USING (job_title)
WINDOW same AS (PARTITION BY family)
