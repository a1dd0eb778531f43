WITH ${imported},
parents AS (
    SELECT title AS job_title, first(pdl_count ORDER BY drop_id, record_no) AS pdl_count
    FROM imported_lines
    WHERE pdl_count IS NOT NULL
    GROUP BY title
),
children AS (SELECT DISTINCT title AS job_title, unnest(related) AS related_title FROM imported_lines)
${all_views}
