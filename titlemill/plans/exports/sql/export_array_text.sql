SELECT load_id, title,
    '{' || array_to_string([
        CASE
            WHEN element IS NULL THEN 'NULL'
            WHEN lower(element) IN ('', 'null') OR regexp_matches(element, '[{},"\\\x20\x09-\x0d]')
            THEN '"' || replace(replace(element, '\', '\\'), '"', '\"') || '"'
            ELSE element
        END
        FOR element IN top_related_titles
    ], ',') || '}' AS array_text
FROM staged_titles
