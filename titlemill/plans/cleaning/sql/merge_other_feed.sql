WITH cleaned AS (
    SELECT p_partkey, p_size, ${cleaned_cells}
    FROM (SELECT *, p_name AS raw_title, p_size::text AS raw_count, [p_type, p_brand] AS raw_cells FROM part)
)
SELECT title, first(p_size ORDER BY p_partkey) FILTER (p_size IS NOT NULL) AS first_count,
    count(*) AS source_rows, list_sort(list_distinct(flatten(list(related)))) AS related
FROM cleaned
GROUP BY title
