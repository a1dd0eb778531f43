WITH starts AS (SELECT DISTINCT attempt_id, file_path, logged_at FROM import_attempts WHERE attempt_state = 'started'),
ends AS (
    SELECT attempt_id, min(logged_at) AS ended_at
    FROM import_attempts
    WHERE attempt_state IN ('finished', 'failed')
    GROUP BY attempt_id
)
SELECT attempt_id, file_path, if(ended_at IS NULL, 'no_end', 'slow') AS status,
    (epoch_us(ended_at) - epoch_us(logged_at)) // 1000000 AS seconds
FROM starts LEFT JOIN ends USING (attempt_id)
WHERE ended_at IS NULL OR epoch_us(ended_at) - epoch_us(logged_at) > 600000000
