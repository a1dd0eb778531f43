-- The three views as one table, from the tables parents and children.
SELECT view_name, job_title, value
FROM (
    SELECT job_title, count(related_title) AS value
    FROM parents LEFT JOIN children USING (job_title)
    GROUP BY job_title
    ORDER BY value DESC, job_title
    LIMIT 10
), unnest(['top_related_titles', 'title_pdl_count']) AS views(view_name)
UNION ALL
SELECT 'manager_titles', NULL, round(avg(pdl_count))::bigint
FROM parents JOIN children USING (job_title)
WHERE related_title = 'manager'
GROUP BY related_title
