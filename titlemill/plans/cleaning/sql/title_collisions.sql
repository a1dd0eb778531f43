WITH ${lines},
spelt AS (
    SELECT title, regexp_replace(lower(raw_title), ${padding}, '', 'g') AS spelling, count(*) AS n
    FROM lines
    WHERE raw_title NOT IN ${missing_markers}
    GROUP BY title, spelling
)
SELECT title, count(*) AS spellings, sum(n)::bigint AS lines,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_lines
FROM spelt
GROUP BY title
HAVING spellings > 1
