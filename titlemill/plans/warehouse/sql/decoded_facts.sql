-- The rows of star_schema_build without the dimension's keys, whose values are open.
SELECT id, job_title, related_title, pdl_count FROM related_titles LEFT JOIN job_titles USING (job_title)
