-- uses: dim_vehicle_merge, silver_readings
SELECT 'dim_policyholder' AS table_name, count(DISTINCT person_id) AS row_count,
    count(DISTINCT person_id) AS current_rows, NULL::BIGINT AS unmatched_rows
FROM raw_policies
UNION ALL
SELECT 'dim_vehicle', count(*), count(*) FILTER (is_current), NULL FROM dim_vehicle_merge
UNION ALL
SELECT 'fact_claims', count(*), NULL, count(*) FILTER (NOT EXISTS (
    FROM dim_vehicle_merge AS v WHERE v.is_current AND v.policy_id = c.policy_id AND v.person_id = c.person_id))
FROM claim_feed AS c
UNION ALL
SELECT 'fact_telematics', count(*), NULL, NULL FROM silver_readings
