WITH ${csv_records}
SELECT drop_id, file_path, first(drop_id) OVER same_text AS first_drop_id,
    file_path = first(file_path) OVER same_text AS same_path
FROM csv_drops
WHERE file_text != ''
WINDOW same_text AS (PARTITION BY file_text ORDER BY drop_id)
QUALIFY drop_id != first_drop_id
