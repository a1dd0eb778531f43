WITH ${outcomes}
SELECT drop_id, file_path, outcome,
    if(outcome = 'imported', data_records, 0) AS records_read,
    (SELECT count(*) FROM imported WHERE imported.drop_id = judged.drop_id) AS titles_staged,
    if(outcome = 'failed', fault, NULL) AS message
FROM judged
