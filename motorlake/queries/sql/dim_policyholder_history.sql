-- uses: all_policies
WITH sightings AS (
    SELECT *, (gender, education, occupation, income, home_val, mstatus, parent1, homekids, kidsdriv, urbanicity, yoj)
        AS tracked
    FROM all_policies
    WHERE extract_ts IS NOT NULL AND person_id IS NOT NULL
    QUALIFY policy_id = min(policy_id) OVER (PARTITION BY extract_ts, person_id)
), openings AS (
    SELECT * FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY person_id ORDER BY extract_ts)
)
SELECT person_id, birth_date, age, gender, education, occupation, income, home_val, mstatus, parent1, homekids,
    kidsdriv, urbanicity, yoj, extract_ts AS effective_start, lead(extract_ts) OVER in_time AS effective_end,
    lead(extract_ts) OVER in_time IS NULL AS is_current, (row_number() OVER in_time)::INT AS version_no
FROM openings
WINDOW in_time AS (PARTITION BY person_id ORDER BY extract_ts)
