-- The importable drops, their cleaned data records, and their staging rows.
${csv_records},
importable AS (
    SELECT *
    FROM well_formed
    JOIN (
        SELECT drop_id,
            min(column_no) FILTER (normalised = 'title') AS title_no,
            min(column_no) FILTER (normalised = 'pdl_count') AS count_no,
            coalesce(list(column_no) FILTER (holds_list), []) AS list_nos
        FROM header_fields
        GROUP BY drop_id
    ) USING (drop_id)
    WHERE title_no IS NOT NULL AND count_no IS NOT NULL
),
imported_lines AS (
    SELECT drop_id, file_path, table_name, record_no, ${cleaned_cells}
    FROM (
        SELECT drop_id, file_path, table_name, record_no, fields[title_no + 1] AS raw_title,
            fields[count_no + 1] AS raw_count, [fields[n + 1] FOR n IN list_nos] AS raw_cells
        FROM records JOIN importable USING (drop_id)
        WHERE record_no > 0
    )
),
imported AS (
    SELECT drop_id, file_path, table_name, title,
        first(pdl_count ORDER BY record_no) FILTER (pdl_count IS NOT NULL) AS pdl_count,
        list_sort(list_distinct(flatten(list(related)))) AS related
    FROM imported_lines
    GROUP BY drop_id, file_path, table_name, title
)
