WITH ${csv_records}
SELECT drop_id, record_no,
    [
        if(record_no = 0 OR fields[n + 1] NOT IN ${missing_markers}, fields[n + 1], NULL)
        FOR n IN range(len(header))
    ] AS fields
FROM records JOIN well_formed USING (drop_id)
