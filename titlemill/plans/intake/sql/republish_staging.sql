WITH ${imported},
again AS (
    SELECT drop_id, regexp_replace(title, ${padding}, '', 'g') AS title,
        first(pdl_count ORDER BY record_no) FILTER (pdl_count IS NOT NULL) AS pdl_count,
        list_sort(list_distinct(flatten(list(related)))) AS related
    FROM imported_lines
    GROUP BY 1, 2
)
SELECT drop_id, title, again.pdl_count, again.related AS top_related_titles,
    CASE
        WHEN imported.related IS NULL THEN 'added'
        WHEN again.related IS NULL THEN 'removed'
        WHEN imported.pdl_count IS DISTINCT FROM again.pdl_count OR imported.related != again.related THEN 'changed'
        ELSE 'kept'
    END AS change
FROM imported FULL JOIN again USING (drop_id, title)
