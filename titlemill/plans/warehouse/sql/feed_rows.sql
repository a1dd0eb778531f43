-- The result of load_named_feed without its ids.
WITH ${imported},
loaded AS (
    SELECT *, list_position(['Vendor_Titles', 'title_feed'], table_name) AS turn FROM imported WHERE turn IS NOT NULL
),
parents AS (
    SELECT job_title, first(pdl_count ORDER BY turn, drop_id) AS pdl_count, min(turn) AS since
    FROM (
        SELECT job_title, pdl_count, 0 AS turn, 0 AS drop_id FROM base_titles
        UNION ALL SELECT title, pdl_count, turn, drop_id FROM loaded WHERE pdl_count IS NOT NULL
    )
    GROUP BY job_title
),
children AS (
    SELECT job_title, related_title, arg_min(table_name, turn) AS loaded_from
    FROM (SELECT title AS job_title, unnest(related) AS related_title, table_name, turn FROM loaded)
    JOIN parents USING (job_title)
    WHERE turn >= since
    GROUP BY ALL
)
SELECT job_title, pdl_count, related_title, loaded_from FROM parents LEFT JOIN children USING (job_title)
