-- uses: silver_policies
WITH judged AS (
    SELECT v.*, v.is_current AND s.policy_id IS NOT NULL
        AND (v.car_type, v.car_use, v.car_age, v.bluebook, v.red_car, v.tif, v.travtime)
            IS DISTINCT FROM (s.car_type, s.car_use, s.car_age, s.bluebook, s.red_car, s.tif, s.travtime) AS closes
    FROM vehicle_history AS v
    LEFT JOIN silver_policies AS s ON v.policy_id = s.policy_id
), kept AS (
    SELECT * EXCLUDE (closes) REPLACE (
        if(closes, TIMESTAMPTZ '2024-02-01 00:00:00+00', effective_end) AS effective_end,
        is_current AND NOT closes AS is_current)
    FROM judged
)
SELECT * FROM kept
UNION ALL
SELECT policy_id, person_id, car_type, car_use, car_age, bluebook, red_car, tif, travtime,
    TIMESTAMPTZ '2024-02-01 00:00:00+00', NULL, true,
    coalesce((SELECT max(version_no) FROM kept WHERE kept.policy_id = s.policy_id), 0) + 1
FROM silver_policies AS s
WHERE policy_id NOT IN (SELECT policy_id FROM kept WHERE is_current)
