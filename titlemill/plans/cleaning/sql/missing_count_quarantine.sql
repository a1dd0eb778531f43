WITH ${lines}
SELECT file_id, title, count(*) AS lines, min(line_no) AS first_line_no,
    if(bool_and(coalesce(raw_count, '') IN ${missing_markers}), 'missing', 'invalid') AS reason
FROM lines
GROUP BY file_id, title
HAVING count(pdl_count) = 0
