WITH last_drops AS (
    SELECT *, (SELECT epoch_us(max(landed_at)) FROM dropped_files) - epoch_us(modified_at) AS age
    FROM dropped_files
    WHERE NOT is_directory
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, drop_id DESC) = 1
)
SELECT file_path, drop_id, age // 3600000000 AS age_hours, count(attempt_id) > 0 AS attempted
FROM last_drops LEFT JOIN import_attempts USING (file_path, modified_at, size_bytes)
WHERE age > 24 * 3600000000
GROUP BY file_path, drop_id, age
HAVING count(*) FILTER (attempt_state = 'finished') = 0
