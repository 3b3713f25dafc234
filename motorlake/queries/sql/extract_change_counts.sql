-- uses: accepted_extracts, dim_policyholder_history, stream_vehicle_history
WITH versions AS (
    SELECT 'policyholder' AS dimension, effective_start, version_no FROM dim_policyholder_history
    UNION ALL
    SELECT 'vehicle', effective_start, version_no FROM stream_vehicle_history
), loads AS (
    SELECT e.extract_ts, dimension,
        (SELECT count(DISTINCT if(dimension = 'vehicle', policy_id, person_id))
            FROM accepted_extracts AS a WHERE a.extract_ts = e.extract_ts) AS brought
    FROM (SELECT DISTINCT extract_ts FROM policy_extracts) AS e, (VALUES ('policyholder'), ('vehicle')) AS d(dimension)
)
SELECT extract_ts, dimension,
    count(*) FILTER (effective_start = extract_ts AND version_no = 1) AS new_keys,
    count(*) FILTER (effective_start = extract_ts AND version_no > 1) AS changed_keys,
    brought - count(*) FILTER (effective_start = extract_ts) AS unchanged_keys,
    count(*) FILTER (effective_start <= extract_ts AND version_no = 1) - brought AS absent_keys
FROM loads
LEFT JOIN versions USING (dimension)
GROUP BY extract_ts, dimension, brought
