WITH ${staged},
counted AS (
    SELECT job_title, count(id) AS count_before
    FROM job_titles LEFT JOIN related_titles USING (job_title)
    GROUP BY job_title
)
SELECT job_title, count_before, count_before + count(related_title) AS count_after
FROM counted LEFT JOIN staged_pairs USING (job_title)
GROUP BY job_title, count_before
