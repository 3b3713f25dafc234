-- The distinct history rows of the policies that have one row per start.
WITH different AS (SELECT DISTINCT * FROM vehicle_history)
SELECT *
FROM different
WHERE policy_id NOT IN (SELECT policy_id FROM different GROUP BY policy_id, effective_start HAVING count(*) > 1)
