-- Counts the sources of every line exactly, without sketches.
WITH lines AS (
    SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), widespread AS (
    SELECT bare, true AS goes FROM lines WHERE bare != '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text,
        count(goes) AS removed
    FROM lines LEFT JOIN widespread USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_lines_removed FROM documents LEFT JOIN cleaned USING (doc_id)
