SELECT job_title, pdl_count,
    first(job_title) OVER (PARTITION BY tidy ORDER BY job_title != tidy, pdl_count DESC, job_title) AS merged_into
FROM (SELECT *, trim(regexp_replace(job_title, '[${white_space}]+', ' ', 'g')) AS tidy FROM job_titles)
QUALIFY job_title != merged_into
