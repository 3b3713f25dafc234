-- uses: all_policies
-- A stored current row lasts until the first sighting that differs from it. So does a version that a sighting opens.
WITH sightings AS (
    SELECT *, (car_type, car_use, car_age, bluebook, red_car, tif, travtime) AS tracked
    FROM all_policies
    WHERE extract_ts IS NOT NULL
), stored AS (
    SELECT *, (car_type, car_use, car_age, bluebook, red_car, tif, travtime) AS tracked
    FROM vehicle_history
    WHERE is_current
), openings AS (
    SELECT *, extract_ts AS effective_start, (row_number() OVER (PARTITION BY policy_id ORDER BY extract_ts)
        + coalesce((SELECT max(version_no) FROM vehicle_history WHERE policy_id = s.policy_id), 0))::INT AS version_no
    FROM (SELECT *, lag(tracked) OVER (PARTITION BY policy_id ORDER BY extract_ts) AS previous FROM sightings) AS s
    WHERE tracked IS DISTINCT FROM previous AND (previous IS NOT NULL OR NOT EXISTS (
        FROM stored WHERE policy_id = s.policy_id AND tracked IS NOT DISTINCT FROM s.tracked))
), closings AS (
    SELECT *, (
        SELECT min(extract_ts) FROM sightings
        WHERE policy_id = v.policy_id AND tracked IS DISTINCT FROM v.tracked
            AND (v.extract_ts IS NULL OR extract_ts > v.extract_ts)) AS load_ts
    FROM (FROM stored UNION ALL BY NAME FROM openings) AS v
)
SELECT load_ts, change_type, policy_id, person_id, car_type, car_use, car_age, bluebook, red_car, tif, travtime,
    effective_start, version_no
FROM (
    SELECT *, 'closed' AS change_type FROM closings WHERE load_ts IS NOT NULL
    UNION ALL BY NAME
    SELECT *, extract_ts AS load_ts, 'opened' AS change_type FROM openings
)
