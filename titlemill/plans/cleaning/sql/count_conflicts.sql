WITH ${lines}
SELECT file_id, title, first(pdl_count ORDER BY line_no) AS kept_count, min(pdl_count) AS min_count,
    max(pdl_count) AS max_count, count(DISTINCT pdl_count) AS distinct_counts
FROM lines
WHERE pdl_count IS NOT NULL
GROUP BY file_id, title
HAVING distinct_counts > 1
