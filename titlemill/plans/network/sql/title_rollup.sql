WITH RECURSIVE ${network},
moves AS (
    SELECT source, first(target ORDER BY listed.pdl_count DESC, target) AS target
    FROM links
    JOIN nodes own ON own.job_title = source
    JOIN nodes listed ON listed.job_title = target
    WHERE listed.pdl_count > own.pdl_count
    GROUP BY source
),
rooted(job_title, root_title, depth) AS (
    SELECT job_title, job_title, 0 FROM nodes WHERE job_title NOT IN (SELECT source FROM moves)
    UNION ALL
    SELECT source, root_title, depth + 1 FROM rooted JOIN moves ON target = job_title
)
SELECT job_title, root_title, depth, (sum(pdl_count) OVER (PARTITION BY root_title))::bigint AS root_total
FROM rooted JOIN nodes USING (job_title)
