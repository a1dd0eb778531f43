WITH ${imported},
versions AS (SELECT file_path, modified_at, size_bytes, min(drop_id) AS drop_id FROM csv_drops GROUP BY ALL),
pending AS (
    SELECT drop_id, file_path, count(DISTINCT attempt_id) AS earlier_attempts
    FROM versions LEFT JOIN import_attempts USING (file_path, modified_at, size_bytes)
    GROUP BY drop_id, file_path
    HAVING count(*) FILTER (attempt_state = 'finished') = 0
)
SELECT drop_id, pending.file_path,
    CASE
        WHEN earlier_attempts > 0 THEN 'retry'
        WHEN pending.file_path IN (SELECT file_path FROM import_attempts) THEN 'changed'
        ELSE 'new'
    END AS reason,
    earlier_attempts,
    coalesce(data_records, 0) AS records_imported
FROM pending LEFT JOIN importable USING (drop_id)
