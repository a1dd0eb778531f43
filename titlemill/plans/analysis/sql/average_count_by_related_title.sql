SELECT related_title, count(*) AS pair_rows, count(DISTINCT job_title) AS titles,
    round(avg(pdl_count))::bigint AS avg_pdl_count
FROM related_titles JOIN job_titles USING (job_title)
GROUP BY related_title
