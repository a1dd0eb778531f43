-- One change cannot touch both the first and the last four of eight or more characters.
WITH ends AS (
    SELECT *, unnest([job_title[:4], job_title[-4:]]) AS untouched FROM job_titles WHERE length(job_title) >= 8
),
candidates AS (
    SELECT DISTINCT a.job_title AS title_a, b.job_title AS title_b,
        if(a.pdl_count >= b.pdl_count, a.job_title, b.job_title) AS preferred
    FROM ends a JOIN ends b USING (untouched)
    WHERE a.job_title < b.job_title AND abs(length(a.job_title) - length(b.job_title)) <= 1
        AND levenshtein(a.job_title, b.job_title) <= 4
),
-- levenshtein counts bytes, so the characters are compared from the first one that differs.
compared AS (
    SELECT *, list_min([n FOR n IN range(1, length(title_a) + 2) IF title_a[n] != title_b[n]]) AS n
    FROM candidates
)
SELECT title_a, title_b, preferred
FROM compared
WHERE title_a[n + 1:] IN (title_b[n:], title_b[n + 1:]) OR title_a[n:] = title_b[n + 1:]
