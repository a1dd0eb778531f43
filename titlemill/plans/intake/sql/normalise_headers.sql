WITH ${csv_records},
told_apart AS (
    SELECT drop_id, column_no, raw_name,
        row_number() OVER (PARTITION BY drop_id, raw_name ORDER BY column_no) - 1 AS repeats,
        if(repeats > 0 AND raw_name != '', raw_name || '.' || repeats, raw_name) AS own_name
    FROM header_fields
)
SELECT drop_id, column_no, raw_name,
    CASE
        WHEN own_name IN ('', 'top related titles') OR starts_with(own_name, 'Unnamed')
        THEN 'column_' || column_no
        ELSE lower(replace(regexp_replace(own_name, ${padding}, '', 'g'), ' ', '_'))
    END AS column_name,
    contains(column_name, 'column_') AS is_list
FROM told_apart
