WITH ${lines}
SELECT job_title, related_title, count(*) AS lines, count(DISTINCT file_id) AS files
FROM (SELECT file_id, title AS job_title, unnest(list_distinct(related)) AS related_title FROM lines)
GROUP BY job_title, related_title
