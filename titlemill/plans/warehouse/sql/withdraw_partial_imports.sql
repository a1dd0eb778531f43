WITH ${imported},
followed AS (
    SELECT drop_id, file_text, lead(file_text) OVER (PARTITION BY file_path ORDER BY landed_at, drop_id) AS next_text
    FROM csv_drops
    WHERE file_text IS NOT NULL
),
marked AS (
    SELECT imported.*, NOT coalesce(starts_with(next_text, file_text) AND next_text != file_text, false) AS remains
    FROM imported JOIN followed USING (drop_id)
),
titles AS (
    SELECT title,
        first(pdl_count ORDER BY drop_id) FILTER (pdl_count IS NOT NULL) AS old_count,
        first(pdl_count ORDER BY drop_id) FILTER (pdl_count IS NOT NULL AND remains) AS new_count,
        len(list_distinct(flatten(list(related)))) AS children,
        len(list_distinct(flatten(list(related) FILTER (remains)))) AS supported
    FROM marked
    GROUP BY title
)
SELECT title AS job_title, old_count, new_count AS pdl_count,
    if(new_count IS NULL, 0, supported) AS children_kept, children - children_kept AS children_removed
FROM titles
WHERE old_count IS NOT NULL
