WITH ${network},
candidates AS (
    SELECT a.source, b.target, count(*) AS paths
    FROM links a JOIN links b ON b.source = a.target
    WHERE a.source != b.target
    GROUP BY a.source, b.target
)
SELECT source AS job_title, (row_number() OVER (PARTITION BY source ORDER BY paths DESC, target))::int AS place,
    target AS suggested_title, paths
FROM candidates ANTI JOIN links USING (source, target)
QUALIFY place <= 3
