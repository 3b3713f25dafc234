-- uses: bronze_readings
SELECT device_id, event_ms, pid, count(*) AS row_count, count(DISTINCT (value, alarm_class)) AS variants,
    min(value) AS min_value, max(value) AS max_value
FROM bronze_readings
WHERE device_id IS NOT NULL AND event_ms IS NOT NULL
GROUP BY ALL
HAVING variants >= 2
