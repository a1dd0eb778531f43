-- Every drop with its outcome, and the fault that it has if it failed.
${imported},
judged AS (
    SELECT d.drop_id, d.file_path, d.modified_at,
        CASE
            WHEN d.drop_id NOT IN (SELECT drop_id FROM csv_drops) THEN 'ignored'
            WHEN w.drop_id IS NULL THEN 'failed'
            WHEN data_records = 0 THEN 'empty'
            WHEN d.drop_id NOT IN (SELECT drop_id FROM importable) THEN 'failed'
            ELSE 'imported'
        END AS outcome,
        CASE
            WHEN d.file_text IS NULL THEN 'the file cannot be read as text'
            WHEN d.drop_id NOT IN (SELECT drop_id FROM records) THEN 'there is no header'
            WHEN d.drop_id IN (SELECT drop_id FROM records WHERE is_open) THEN 'the text ends inside quotes'
            WHEN w.drop_id IS NULL THEN 'a record has more fields than the header'
            WHEN d.drop_id NOT IN (SELECT drop_id FROM header_fields WHERE normalised = 'title')
                THEN 'there is no title column'
            ELSE 'there is no pdl_count column'
        END AS fault,
        data_records
    FROM dropped_files d LEFT JOIN well_formed w ON w.drop_id = d.drop_id
)
