-- uses: bronze_readings, stream_distinct_readings
WITH readings AS (
    SELECT device_id, event_ms, pid, value, alarm_class, bool_or(NOT live) AS in_batch, bool_or(live) AS in_live
    FROM (SELECT *, false AS live FROM bronze_readings UNION ALL SELECT *, true FROM stream_distinct_readings)
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + floor(event_ms / 86400000)::INT AS event_date,
    count(*) FILTER (in_batch) AS rows_before, count(*) FILTER (NOT in_batch) AS inserted,
    count(*) FILTER (in_batch AND in_live) AS already_present, count(*) AS rows_after
FROM readings
GROUP BY ALL
