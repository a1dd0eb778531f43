WITH ${lines}
SELECT DISTINCT
    md5(array_to_string([title, coalesce(pdl_count::text, 'nan')] || related, ','))::uuid::text AS row_id,
    title, pdl_count
FROM lines
