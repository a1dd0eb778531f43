WITH ${lines},
merged AS (
    SELECT file_id, title, count(*) AS copies, count(DISTINCT line_no) AS n, count(pdl_count) > 0 AS counted,
        len(list_distinct(flatten(list(related)))) AS children
    FROM received
    GROUP BY file_id, title
)
SELECT file_id, sum(copies)::bigint AS rows_received, sum(n)::bigint AS lines,
    sum(if(title = 'no data', n, 0))::bigint AS no_data_lines, count(*) AS titles,
    count(*) FILTER (counted) AS parent_rows, sum(if(counted, children, 0))::bigint AS child_rows
FROM merged
GROUP BY file_id
