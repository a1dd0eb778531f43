WITH RECURSIVE ${network},
degrees AS (SELECT source, count(*) AS degree FROM links GROUP BY source),
inflows AS (
    SELECT source, target, 1 / degree AS share FROM links JOIN degrees USING (source)
    UNION ALL
    SELECT job_title, job_title, 0 FROM nodes
),
scores(pass, job_title, score) AS (
    SELECT 0, job_title, 1::double FROM nodes
    UNION ALL
    SELECT pass + 1, target, 0.15 + 0.85 * (sum(score * share) + any_value(stranded))
    FROM (
        SELECT pass, job_title, score, avg(if(degree IS NULL, score, 0)) OVER () AS stranded
        FROM scores LEFT JOIN degrees ON source = job_title
        WHERE pass < 10
    ) JOIN inflows ON source = job_title
    GROUP BY pass, target
)
SELECT job_title, score FROM scores WHERE pass = 10
