-- uses: silver_policies
SELECT policy_id, person_id, car_type, car_use, car_age, bluebook, red_car, tif, travtime,
    sha256(array_to_string(list_transform(
        [car_type, car_use, car_age::VARCHAR, if(bluebook = 0, 0, bluebook)::VARCHAR, red_car,
            tif::VARCHAR, travtime::VARCHAR],
        lambda text: coalesce(replace(replace(text, '\', '\\'), '|', '\|'), '\N')), '||')) AS row_hash,
    TIMESTAMPTZ '2024-02-01 00:00:00+00' AS effective_start, NULL::TIMESTAMPTZ AS effective_end,
    true AS is_current, 1 AS version_no
FROM silver_policies
