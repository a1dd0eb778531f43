SELECT title, count(*) AS staged_rows, min(load_id) AS first_load_id, max(load_id) AS last_load_id,
    count(job_title) > 0 AS in_warehouse,
    len(list_distinct(list(s.pdl_count) || list(j.pdl_count))) AS distinct_counts
FROM staged_titles s LEFT JOIN job_titles j ON job_title = title
GROUP BY title
HAVING staged_rows > 1 OR in_warehouse
