WITH ${csv_records},
compared AS (
    SELECT drop_id, table_name, min(drop_id) OVER (PARTITION BY table_name) AS baseline_drop_id
    FROM well_formed
    WHERE data_records > 0
),
named AS (SELECT drop_id AS owner_id, normalised AS column_name FROM header_fields WHERE NOT holds_list),
own AS (SELECT compared.*, column_name FROM compared JOIN named ON owner_id = drop_id),
expected AS (SELECT compared.*, column_name FROM compared JOIN named ON owner_id = baseline_drop_id)
SELECT *, 'added' AS change FROM (FROM own EXCEPT FROM expected)
UNION ALL
SELECT *, 'missing' FROM (FROM expected EXCEPT FROM own)
