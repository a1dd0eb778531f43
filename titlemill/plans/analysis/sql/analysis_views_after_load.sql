WITH ${staged},
added AS (SELECT * FROM staged_parents ANTI JOIN job_titles USING (job_title)),
parents AS (FROM job_titles UNION ALL FROM added),
children AS (
    SELECT job_title, related_title FROM related_titles
    UNION ALL
    SELECT DISTINCT job_title, related_title FROM staged_pairs JOIN added USING (job_title)
)
${all_views}
