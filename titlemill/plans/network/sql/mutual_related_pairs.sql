WITH ${network}
SELECT source AS title_a, target AS title_b, a.pdl_count AS count_a, b.pdl_count AS count_b
FROM (SELECT source, target FROM links INTERSECT SELECT target, source FROM links)
JOIN nodes a ON a.job_title = source
JOIN nodes b ON b.job_title = target
WHERE source < target
