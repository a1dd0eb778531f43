SELECT unnest(['new', 'dev_reset']) AS scenario, job_title, pdl_count FROM base_titles
UNION ALL
SELECT 'existing', job_title, pdl_count FROM job_titles
UNION ALL
SELECT 'existing', job_title, pdl_count FROM base_titles WHERE NOT EXISTS (FROM job_titles)
