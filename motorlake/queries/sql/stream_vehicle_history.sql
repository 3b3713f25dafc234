-- uses: all_policies
WITH sightings AS (
    SELECT *, (car_type, car_use, car_age, bluebook, red_car, tif, travtime) AS tracked
    FROM all_policies
    WHERE extract_ts IS NOT NULL
), openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY policy_id ORDER BY extract_ts)
)
SELECT policy_id, person_id, car_type, car_use, car_age, bluebook, red_car, tif, travtime,
    extract_ts AS effective_start, lead(extract_ts) OVER in_time AS effective_end,
    lead(extract_ts) OVER in_time IS NULL AS is_current, (row_number() OVER in_time)::INT AS version_no
FROM openings
WINDOW in_time AS (PARTITION BY policy_id ORDER BY extract_ts)
