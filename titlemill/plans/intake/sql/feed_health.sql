WITH ${outcomes},
days AS (
    SELECT table_name, make_timestamp(epoch_us(j.modified_at))::DATE AS day,
        count(*) FILTER (outcome = 'imported') AS imported,
        count(*) FILTER (outcome = 'empty') AS empty,
        count(*) FILTER (outcome = 'failed') AS failed,
        sum(if(outcome = 'imported', data_records, 0))::BIGINT AS records_read
    FROM judged j JOIN csv_drops USING (drop_id)
    GROUP BY ALL
)
SELECT *,
    (day - (SELECT max(e.day) FROM days e WHERE e.table_name = d.table_name AND e.day < d.day) - 1)::INT AS silent_days,
    if(day = max(day) OVER (PARTITION BY table_name), max(day) OVER () - day, NULL)::INT AS silent_since
FROM days d
