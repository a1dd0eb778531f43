WITH ${lines}
SELECT title, min(file_id) AS first_file_id, make_timestamp(epoch_us(min(landed_at)))::date AS first_day,
    count(pdl_count) > 0 AS has_count
FROM lines
WHERE title NOT IN (SELECT job_title FROM job_titles)
GROUP BY title
