WITH different AS (
    SELECT *, count(*) AS copies FROM policy_extracts GROUP BY ALL
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY extract_ts, policy_id) AS variants FROM different
)
SELECT extract_ts, sum(copies)::BIGINT AS total_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (policy_id IS NULL) AS null_key_rows,
    count(policy_id) FILTER (variants > 1) AS conflicting_rows,
    count(policy_id) FILTER (variants = 1) AS accepted_rows
FROM judged
GROUP BY extract_ts
