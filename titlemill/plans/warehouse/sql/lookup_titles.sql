-- The rows of lookup_extend without title_id, whose new values are open.
WITH used AS (
    SELECT job_title AS title, true AS listed FROM job_titles
    UNION
    SELECT unnest([job_title, related_title]), true FROM related_titles
)
SELECT title, title_id AS old_id, listed IS NOT NULL AS in_use FROM title_lookup FULL JOIN used USING (title)
