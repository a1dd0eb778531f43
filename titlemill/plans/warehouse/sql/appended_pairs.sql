-- The rows of append_related_with_ids without their ids, whose order is open.
WITH ${staged}
SELECT job_title, related_title FROM staged_pairs SEMI JOIN job_titles USING (job_title)
EXCEPT
SELECT job_title, related_title FROM related_titles
