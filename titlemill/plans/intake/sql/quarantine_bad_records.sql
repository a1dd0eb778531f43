WITH ${csv_records},
judged AS (
    SELECT drop_id, record_no, len(fields)::int AS field_count,
        first(field_count) OVER (PARTITION BY drop_id ORDER BY record_no) AS width,
        CASE WHEN is_open THEN 'open_quote' WHEN field_count > width THEN 'too_many_fields' END AS reason
    FROM records
)
SELECT drop_id, record_no, reason, field_count, width AS header_fields,
    count(*) FILTER (record_no > 0 AND reason IS NULL) OVER (PARTITION BY drop_id) AS good_records
FROM judged
QUALIFY reason IS NOT NULL
