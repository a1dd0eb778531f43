WITH ${imported}
SELECT table_name, title, count(*) AS staged_rows, sum(pdl_count)::bigint AS count_sum,
    sum(len(related))::bigint AS list_entries
FROM imported
GROUP BY table_name, title
