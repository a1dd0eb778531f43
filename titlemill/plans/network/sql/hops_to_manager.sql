WITH RECURSIVE ${network},
reached(job_title, hops, next_title) USING KEY (job_title) AS (
    SELECT job_title, 0, NULL::text FROM nodes WHERE job_title = 'manager'
    UNION ALL
    SELECT source, min(hops) + 1, min(target)
    FROM reached JOIN links ON target = job_title
    WHERE source NOT IN (SELECT job_title FROM recurring.reached)
    GROUP BY source
)
SELECT job_title, pdl_count, hops, next_title FROM nodes LEFT JOIN reached USING (job_title)
