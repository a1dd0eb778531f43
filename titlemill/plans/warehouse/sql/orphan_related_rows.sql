SELECT id, job_title, related_title FROM related_titles ANTI JOIN job_titles USING (job_title)
