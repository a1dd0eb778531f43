SELECT job_title, pdl_count, count(DISTINCT related_title) AS matches,
    bool_or(related_title = 'manager') AS lists_exact
FROM job_titles JOIN related_titles USING (job_title)
WHERE contains(related_title, 'manager')
GROUP BY job_title, pdl_count
