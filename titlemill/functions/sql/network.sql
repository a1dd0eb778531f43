-- The job titles as nodes, and the distinct links between different ones.
nodes AS (SELECT * FROM job_titles WHERE job_title != 'no data'),
links AS (
    SELECT DISTINCT job_title AS source, related_title AS target
    FROM related_titles
    WHERE job_title != related_title
        AND job_title IN (SELECT job_title FROM nodes)
        AND related_title IN (SELECT job_title FROM nodes)
)
