-- uses: ordered_versions
WITH attributes AS (
    SELECT policy_id, effective_start AS changed_at,
        unnest(['car_type', 'car_use', 'red_car', 'car_age', 'bluebook', 'tif', 'travtime']) AS attribute,
        unnest([car_type, car_use, red_car, NULL, NULL, NULL, NULL]) AS new_text,
        unnest([NULL, NULL, NULL, car_age, bluebook, tif, travtime]) AS new_number
    FROM ordered_versions
)
SELECT policy_id, changed_at, attribute, lag(new_text) OVER in_time AS old_text, new_text,
    lag(new_number) OVER in_time AS old_number, new_number
FROM attributes
WINDOW in_time AS (PARTITION BY policy_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER in_time > 1 AND (old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number)
