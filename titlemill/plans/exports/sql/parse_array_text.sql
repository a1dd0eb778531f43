WITH cut AS (
    SELECT DISTINCT title, top_related_titles AS array_text, ${comma_pieces} AS pieces,
        regexp_extract_all(array_text, '(?s)"(?:[^"\\]|\\.)*"|[^{},"\\]+') AS elements
    FROM staged_text
),
parsed AS (
    SELECT title, array_text, pieces,
        CASE
            WHEN array_text IS NULL THEN 'null'
            WHEN array_text = '{' || array_to_string(elements, ',') || '}' THEN 'ok'
            ELSE 'broken'
        END AS status,
        [
            if(element[1] = '"', regexp_replace(element[2:-2], '(?s)\\(.)', '\1', 'g'), nullif(element, 'NULL'))
            FOR element IN if(status = 'ok', elements, NULL)
        ] AS related
    FROM cut
)
SELECT title, array_text, status, related, if(status = 'ok', related IS DISTINCT FROM pieces, NULL) AS split_differs
FROM parsed
