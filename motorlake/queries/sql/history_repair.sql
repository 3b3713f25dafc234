-- uses: ordered_versions
WITH changes AS (
    SELECT *, last_value(effective_end) OVER whole AS last_end, last_value(is_current) OVER whole AS last_current
    FROM (SELECT *, (car_type, car_use, car_age, bluebook, red_car, tif, travtime) AS tracked FROM ordered_versions)
    WINDOW whole AS (
        PARTITION BY policy_id ORDER BY effective_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY policy_id ORDER BY effective_start)
)
SELECT policy_id, person_id, car_type, car_use, car_age, bluebook, red_car, tif, travtime, effective_start,
    coalesce(lead(effective_start) OVER in_time, last_end) AS effective_end,
    lead(effective_start) OVER in_time IS NULL AND last_current AS is_current,
    (row_number() OVER in_time)::INT AS version_no
FROM changes
WINDOW in_time AS (PARTITION BY policy_id ORDER BY effective_start)
