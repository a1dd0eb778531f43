WITH ${outcomes},
present AS (
    SELECT *, epoch_us(max(landed_at) OVER ()) - epoch_us(landed_at) AS age
    FROM dropped_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, drop_id DESC) = 1
)
SELECT p.file_path, drop_id,
    CASE
        WHEN is_directory OR contains(p.file_path, '/') THEN 'left'
        WHEN file_text IS NULL OR age < 2000000 THEN 'waiting'
        WHEN outcome = 'ignored' THEN 'other_type'
        WHEN finished THEN 'done_before'
        ELSE outcome
    END AS state,
    if(state = 'imported', data_records, 0) AS records_imported,
    state NOT IN ('left', 'waiting') AS safe_to_clear,
    if(safe_to_clear, md5(file_text), NULL) AS text_md5
FROM present p
LEFT JOIN (
    SELECT file_path, modified_at, size_bytes, bool_or(attempt_state = 'finished') AS finished
    FROM import_attempts
    GROUP BY ALL
) USING (file_path, modified_at, size_bytes)
JOIN judged USING (drop_id)
