WITH ${csv_records},
headers AS (SELECT drop_id, list(normalised ORDER BY column_no) AS names FROM header_fields GROUP BY drop_id),
cells AS (
    SELECT drop_id, record_no,
        fields[list_position(names, 'title')] AS title,
        fields[list_position(names, 'median_pay')] AS pay_text,
        fields[list_position(names, 'is_remote')] AS remote_text,
        fields[list_position(names, 'first_seen')] AS seen_text
    FROM records JOIN headers USING (drop_id)
    WHERE record_no > 0
),
filled AS (
    SELECT drop_id, record_no, if(COLUMNS('title|_text') IN ${missing_markers}, NULL, COLUMNS('title|_text'))
    FROM cells
)
SELECT drop_id, record_no, title,
    try_cast(pay_text AS double) AS median_pay,
    try_cast(trim(remote_text) AS boolean) AS is_remote,
    try_cast(seen_text AS date) AS first_seen,
    list_filter([
        if(median_pay IS NULL, 'median_pay=' || pay_text, NULL),
        if(is_remote IS NULL, 'is_remote=' || remote_text, NULL),
        if(first_seen IS NULL, 'first_seen=' || seen_text, NULL)
    ], lambda misfit: misfit IS NOT NULL) AS misfits
FROM filled
