WITH ${lines}
SELECT file_id, title,
    first(pdl_count ORDER BY line_no) FILTER (pdl_count IS NOT NULL) AS pdl_count,
    list_sort(list_distinct(flatten(list(related)))) AS top_related_titles
FROM lines
GROUP BY file_id, title
