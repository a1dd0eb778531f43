WITH unmatched AS (
    SELECT related_title, count(DISTINCT job_title) AS listed_by,
        regexp_replace(
            regexp_replace(lower(related_title), ${padding}, '', 'g'), '[^a-z0-9${white_space}]', '', 'g'
        ) AS cleaned
    FROM related_titles
    WHERE related_title NOT IN (SELECT job_title FROM job_titles)
    GROUP BY related_title
)
SELECT related_title, listed_by, job_title AS clean_match
FROM unmatched LEFT JOIN job_titles ON job_title = cleaned AND regexp_matches(job_title, '[a-z0-9]')
