-- uses: silver_policies
WITH spelt AS (
    -- From ten million on, Spark writes a double as 1.24E7.
    SELECT *, list_transform([income, home_val, yoj], lambda number: if(
        abs(number) < 1e7, if(number = 0, 0, number)::VARCHAR,
        regexp_replace(printf('%.14E', number), '(\.\d+?)0*E\+0?', '\1E'))) AS doubles
    FROM silver_policies
)
SELECT person_id, birth_date, age, gender, education, occupation, income, home_val, mstatus, parent1, homekids,
    kidsdriv, urbanicity, yoj,
    sha256(array_to_string(list_transform(
        [gender, education, occupation, doubles[1], doubles[2], mstatus, parent1, homekids::VARCHAR,
            kidsdriv::VARCHAR, urbanicity, doubles[3]],
        lambda text: coalesce(replace(replace(text, '\', '\\'), '|', '\|'), '\N')), '||')) AS row_hash,
    TIMESTAMPTZ '2024-02-01 00:00:00+00' AS effective_start, NULL::TIMESTAMPTZ AS effective_end,
    true AS is_current, 1 AS version_no
FROM spelt
WHERE person_id IS NOT NULL
QUALIFY policy_id = min(policy_id) OVER (PARTITION BY person_id)
