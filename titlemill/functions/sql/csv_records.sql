-- The CSV drops, their records, the well-formed ones among them, and their header fields.
csv_drops AS (
    SELECT *,
        replace(regexp_replace(split_part(file_path, '.', 1), ${padding}, '', 'g'), ' ', '_') AS table_name
    FROM dropped_files
    WHERE NOT is_directory AND NOT contains(file_path, '/') AND ends_with(file_path, '.csv')
),
record_lists AS (
    SELECT drop_id, list_filter(
        regexp_extract_all(regexp_replace(file_text, '^\x{feff}', ''), '${csv_field}(?:,${csv_field})*'),
        lambda record: NOT regexp_full_match(record, '[ \t]*')
    ) AS texts
    FROM csv_drops
),
records AS (
    SELECT drop_id, (n - 1)::int AS record_no,
        regexp_extract_all(',' || record, ',(${csv_field})', 1) AS raw_fields,
        regexp_full_match(raw_fields[-1], '"([^"]|"")*') AS is_open,
        [
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            FOR field IN raw_fields
        ] AS fields
    FROM (SELECT drop_id, unnest(texts) AS record, generate_subscripts(texts, 1) AS n FROM record_lists)
),
well_formed AS (
    SELECT *
    FROM csv_drops
    JOIN (
        SELECT drop_id, arg_min(fields, record_no) AS header, count(*) - 1 AS data_records
        FROM records
        GROUP BY drop_id
        HAVING NOT bool_or(is_open) AND max(len(fields)) = arg_min(len(fields), record_no)
    ) USING (drop_id)
),
header_fields AS (
    SELECT drop_id, (n - 1)::int AS column_no, raw_name,
        replace(lower(regexp_replace(raw_name, ${padding}, '', 'g')), ' ', '_') AS normalised,
        raw_name IN ('', 'top related titles') OR starts_with(raw_name, 'Unnamed')
            OR contains(normalised, 'column_') AS holds_list
    FROM (SELECT drop_id, unnest(header) AS raw_name, generate_subscripts(header, 1) AS n FROM well_formed)
)
