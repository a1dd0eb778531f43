-- The rows of warehouse_build without their ids, whose values are open.
WITH ${staged}
SELECT DISTINCT job_title, pdl_count, related_title FROM staged_parents LEFT JOIN staged_pairs USING (job_title)
