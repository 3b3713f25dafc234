SELECT *
FROM (SELECT DISTINCT * FROM policy_extracts WHERE policy_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY extract_ts, policy_id) = 1
