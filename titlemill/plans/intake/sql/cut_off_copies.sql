WITH ${csv_records},
followed AS (
    SELECT *, lead(drop_id) OVER in_order AS next_drop_id, lead(file_text) OVER in_order AS next_text
    FROM csv_drops
    WHERE file_text IS NOT NULL
    WINDOW in_order AS (PARTITION BY file_path ORDER BY landed_at, drop_id)
)
SELECT drop_id, file_path, next_drop_id, strlen(next_text) - strlen(file_text) AS missing_bytes
FROM followed
WHERE starts_with(next_text, file_text) AND next_text != file_text
