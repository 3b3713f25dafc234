-- uses: bronze_policies, silver_policies
WITH layers AS (
    SELECT to_json(r) AS raw, to_json(b) AS bronze, to_json(s) AS silver
    FROM raw_policies AS r
    JOIN bronze_policies AS b ON b.policy_id = r.policy_id
    JOIN silver_policies AS s ON s.policy_id = r.policy_id
)
SELECT column_name, count(raw) AS row_count,
    count(raw) - count(raw ->> column_name) AS raw_nulls,
    count(raw) - count(bronze ->> column_name) AS bronze_nulls,
    count(raw) - count(silver ->> if(column_name = 'birth', 'birth_date', column_name)) AS silver_nulls,
    count(*) FILTER ((silver ->> (column_name || '_imputed')) = 'true') AS imputed,
    count(*) FILTER (starts_with(silver ->> column_name, 'z_')) AS prefix_left
FROM (SELECT column_name FROM (DESCRIBE raw_policies) WHERE column_name <> 'policy_id')
LEFT JOIN layers ON true
GROUP BY column_name
