WITH ${lines},
mentions AS (
    SELECT *, count(*) OVER (PARTITION BY listed) AS n
    FROM (SELECT file_id, line_no, unnest(list_distinct(related)) AS listed FROM lines)
    WHERE listed != ''
)
SELECT a.listed AS title_a, b.listed AS title_b, count(*) AS lines_both, a.n AS lines_a, b.n AS lines_b
FROM mentions a JOIN mentions b USING (file_id, line_no)
WHERE a.listed < b.listed
GROUP BY ALL
HAVING lines_both >= 3
