WITH ${lines}
SELECT file_id, line_no, related AS top_related_titles FROM lines
