WITH ${imported},
newest AS (
    SELECT drop_id
    FROM importable
    WHERE data_records > 0
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, drop_id DESC) = 1
)
SELECT file_path, title, drop_id, pdl_count, len(related) AS related_count
FROM imported JOIN newest USING (drop_id)
