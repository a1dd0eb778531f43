WITH judged AS (
    SELECT *, title IN (SELECT job_title FROM job_titles) AS known,
        load_id > min(load_id) OVER (PARTITION BY title) AS repeated
    FROM staged_titles
)
SELECT load_id, count(*) AS staged_rows, count(*) - count(pdl_count) AS null_counts,
    count(*) FILTER (known) AS existing_titles, count(*) FILTER (repeated) AS repeated_titles,
    null_counts + existing_titles + repeated_titles = 0 AS committed,
    if(committed, staged_rows, 0) AS parents_added,
    if(committed, coalesce(sum(list_count(top_related_titles)), 0), 0)::bigint AS children_added
FROM judged
GROUP BY load_id
