WITH ${lines},
winners AS (
    SELECT title AS job_title, pdl_count, file_id
    FROM lines
    WHERE pdl_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY modified_at DESC, file_id DESC, line_no) = 1
)
SELECT job_title, coalesce(winners.pdl_count, job_titles.pdl_count) AS pdl_count, file_id AS source_file_id
FROM job_titles FULL JOIN winners USING (job_title)
