WITH ${outcomes}
SELECT file_path, drop_id, fault AS message,
    count(*) FILTER (outcome = 'failed') OVER (PARTITION BY file_path) AS failures,
    bool_or(outcome = 'imported') OVER (PARTITION BY file_path) AS ever_imported
FROM judged
WHERE outcome != 'ignored'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, drop_id DESC) = 1 AND outcome = 'failed'
