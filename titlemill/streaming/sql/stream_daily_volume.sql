WITH ${lines}
SELECT make_timestamp(epoch_us(modified_at))::date AS day, count(*) AS lines, count(DISTINCT file_id) AS files,
    count(*) - count(pdl_count) AS lines_without_count,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(modified_at) > 24 * 3600000000) AS late_lines
FROM lines
GROUP BY day
